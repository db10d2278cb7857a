WITH cells AS (
    SELECT 'BRASIL' AS mercado, *
    FROM (SELECT COLUMNS(* EXCLUDE (updated_at))::VARCHAR FROM raw_brasil)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archivo_fuente))))
    UNION ALL
    SELECT 'MEXICO', *
    FROM (SELECT COLUMNS(* EXCLUDE (updated_at))::VARCHAR FROM raw_mexico)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archivo_fuente))))
),
typed AS (
    SELECT *, column_name NOT IN ('duracion', 'valor_dolar', 'duracion_programada', 'seg_truncados') AS is_text
    FROM cells
)
SELECT mercado, archivo_fuente, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct, IF(is_text, count(*) FILTER (cell = ''), NULL) AS n_empty,
    IF(is_text, max(length(cell))::INT, NULL) AS max_length
FROM typed
GROUP BY mercado, archivo_fuente, column_name, is_text
