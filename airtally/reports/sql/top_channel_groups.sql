-- needs: valid_spots
SELECT row_number() OVER (ORDER BY count(*) DESC, grupo_canal)::INT AS rank_no, grupo_canal, count(*) AS spots
FROM valid_spots
WHERE grupo_canal IS NOT NULL
GROUP BY grupo_canal
QUALIFY rank_no <= 10
