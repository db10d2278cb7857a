-- needs: valid_spots
SELECT grupo_canal, count(*) AS spots, count(*) / sum(count(*)) OVER () AS spot_share
FROM valid_spots
GROUP BY grupo_canal
