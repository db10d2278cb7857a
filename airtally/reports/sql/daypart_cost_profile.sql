-- needs: valid_spots
SELECT segmento_horario, count(*) AS spots, count(*) / sum(count(*)) OVER () AS spot_share,
    sum(cost) AS spend, sum(cost) / nullif(sum(sum(cost)) OVER (), 0) AS spend_share, avg(cost) AS cost_per_spot,
    avg(cost) / (SELECT nullif(avg(cost), 0) FROM valid_spots WHERE segmento_horario = 'Day') AS ratio_to_day
FROM valid_spots
GROUP BY segmento_horario
