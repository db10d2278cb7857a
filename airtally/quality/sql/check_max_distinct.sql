WITH files AS (
    SELECT DISTINCT 'BRASIL' AS mercado, archivo_fuente FROM raw_brasil
    UNION SELECT 'MEXICO', archivo_fuente FROM raw_mexico
),
judged AS (
    SELECT *, NOT (archivo_fuente SIMILAR TO '\d{8}' AND try_strptime(archivo_fuente, '%Y%m%d') IS NOT NULL) AS undated
    FROM files
)
SELECT mercado, count(archivo_fuente) AS raw_files, least(raw_files, 2) AS staged_files,
    count(*) FILTER (undated) AS undated_files, max(archivo_fuente) FILTER (undated) AS greatest_undated,
    undated_files = 0 AS passed
FROM (VALUES ('BRASIL'), ('MEXICO')) AS markets (mercado) LEFT JOIN judged USING (mercado)
GROUP BY mercado
