-- needs: valid_spots
SELECT marca_comercial, mercado, medio, segmento_horario, count(*) AS spots, sum(cost) AS spend,
    avg(cost) AS cost_per_spot, avg(duracion_segundos) AS avg_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY marca_comercial) AS spot_share
FROM valid_spots
WHERE marca_comercial IS NOT NULL
GROUP BY marca_comercial, mercado, medio, segmento_horario
