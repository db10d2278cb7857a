-- needs: valid_spots
SELECT mercado, segmento_horario, sum(cost) AS spend FROM valid_spots GROUP BY ALL
