WITH per_key AS (
    SELECT 'BRASIL' AS mercado, archivo_fuente, count(*) AS copies, count(DISTINCT report) AS variants,
        count(DISTINCT plaza) AS cities
    FROM (SELECT * EXCLUDE (updated_at) FROM raw_brasil) AS report
    GROUP BY archivo_fuente, fecha, hora, emisora, marca, version, duracion
    UNION ALL
    SELECT 'MEXICO', archivo_fuente, count(*), count(DISTINCT report), count(DISTINCT localidad)
    FROM (SELECT * EXCLUDE (updated_at) FROM raw_mexico) AS report
    GROUP BY archivo_fuente, hora_gmt, canal, marca, version, duracion_programada
)
SELECT mercado, archivo_fuente, sum(copies)::BIGINT AS n_rows, count(*) AS n_keys,
    sum(copies - variants)::BIGINT AS surplus_copies, count(*) FILTER (variants > 1) AS conflicting_keys,
    count(*) FILTER (cities > 1) AS multi_city_keys
FROM per_key
GROUP BY ALL
