-- needs: valid_spots
SELECT medio, count(*) AS spots, count(*) / sum(count(*)) OVER () AS spot_share FROM valid_spots GROUP BY medio
