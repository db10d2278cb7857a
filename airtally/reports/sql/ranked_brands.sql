-- Every brand with its place by spend.
-- needs: valid_spots
SELECT row_number() OVER (ORDER BY round(sum(cost), 2) DESC, marca_comercial)::INT AS rank_no, marca_comercial,
    sum(cost) AS spend, count(*) AS spots
FROM valid_spots
WHERE marca_comercial IS NOT NULL
GROUP BY marca_comercial
