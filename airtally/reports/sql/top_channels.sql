-- needs: valid_spots
SELECT row_number() OVER (ORDER BY count(*) DESC, canal_normalizado)::INT AS rank_no, canal_normalizado,
    count(*) AS spots
FROM valid_spots
WHERE canal_normalizado IS NOT NULL
GROUP BY canal_normalizado
QUALIFY rank_no <= 10
