-- needs: parsed_brasil, parsed_mexico, impute_costs
WITH reports (sighting, city, cost) AS (
    SELECT ('BRASIL', archivo_fuente, emisora, fecha_emision, hora_emision, marca, ifnull(version, ''), duracion),
        plaza, nullif(valor_dolar, 0)
    FROM parsed_brasil
    UNION ALL
    SELECT
        ('MEXICO', archivo_fuente, canal, fecha_emision, hora_emision, marca, ifnull(version, ''), duracion_programada),
        localidad, NULL
    FROM parsed_mexico
),
left_out AS (
    SELECT mercado, archivo_fuente, canal_raw, sighting, coalesce(max(cost), max(costo_usd_estimado), 0) AS worth
    FROM impute_costs
    JOIN reports ON sighting IS NOT DISTINCT FROM (
        mercado, archivo_fuente, canal_raw, fecha_emision, hora_emision, marca_raw, ifnull(version, ''),
        IF(mercado = 'BRASIL', duracion_segundos, duracion_programada_segundos)
    )
    WHERE is_valid AND city <> localidad
    GROUP BY mercado, archivo_fuente, canal_raw, sighting, city
)
SELECT mercado, archivo_fuente, canal_raw, count(DISTINCT sighting) AS spots, count(*) AS extra_airings,
    sum(worth) AS uncounted_cost
FROM left_out
GROUP BY ALL
