-- needs: valid_spots
SELECT mercado, canal_normalizado, segmento_horario, fecha_emision, hora_emision, marca_raw, duracion_segundos,
    costo_usd_real,
    costo_usd_real / duracion_segundos AS cost_per_second,
    median(cost_per_second) OVER peers AS peer_median,
    CASE WHEN cost_per_second > 5 * peer_median THEN 'high' WHEN cost_per_second < peer_median / 5 THEN 'low' END
        AS direction
FROM valid_spots
WHERE costo_usd_real IS NOT NULL AND canal_normalizado IS NOT NULL AND segmento_horario IS NOT NULL
    AND duracion_segundos > 0
WINDOW peers AS (PARTITION BY mercado, canal_normalizado, segmento_horario)
QUALIFY count(*) OVER peers >= 5 AND peer_median > 0 AND direction IS NOT NULL
