-- needs: normalize_brands
WITH booked AS (
    SELECT *, least(greatest(ifnull(segundos_truncados, 0), 0), duracion_programada_segundos) AS lost
    FROM normalize_brands
    WHERE is_valid AND mercado = 'MEXICO' AND duracion_programada_segundos > 0
)
SELECT marca_comercial, canal_normalizado, count(*) AS spots, count(*) FILTER (lost > 0) AS cut_spots,
    sum(duracion_programada_segundos)::BIGINT AS scheduled_seconds, sum(lost)::BIGINT AS lost_seconds,
    sum(ifnull(costo_usd_final, 0) * lost / duracion_programada_segundos) AS lost_value
FROM booked
GROUP BY ALL
HAVING sum(lost) > 0
