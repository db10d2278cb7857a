-- needs: valid_spots
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY round(sum(cost), 2) DESC, sector)::INT AS rank_no, sector, sum(cost) AS spend,
        sum(cost) / (SELECT nullif(sum(cost), 0) FROM valid_spots) AS spend_share
    FROM valid_spots
    WHERE sector IS NOT NULL
    GROUP BY sector
)
SELECT *, sum(spend_share) OVER (ORDER BY rank_no) AS cumulative_share FROM ranked
