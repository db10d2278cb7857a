-- needs: parsed_brasil, parsed_mexico
WITH reports AS (
    SELECT 'BRASIL' AS mercado, archivo_fuente, updated_at, fecha_emision FROM parsed_brasil
    UNION ALL
    SELECT 'MEXICO', archivo_fuente, updated_at, fecha_emision FROM parsed_mexico
),
files AS (
    SELECT mercado, archivo_fuente,
        IF(archivo_fuente SIMILAR TO '\d{8}', try_strptime(archivo_fuente, '%Y%m%d')::DATE, NULL) AS file_date,
        min(fecha_emision) AS first_date, max(fecha_emision) AS last_date, count(DISTINCT fecha_emision) AS n_dates,
        list_distinct(list(fecha_emision)) AS dates, min(updated_at) AS loaded
    FROM reports
    GROUP BY mercado, archivo_fuente
)
SELECT own.* EXCLUDE (dates, loaded),
    own.last_date - own.first_date + 1 - own.n_dates AS missing_dates,
    previous.archivo_fuente AS previous_file,
    (own.file_date - previous.file_date)::INT AS days_since_previous,
    IF(previous_file IS NULL, NULL, len(list_intersect(own.dates, previous.dates))) AS shared_dates,
    previous.n_dates - shared_dates AS dropped_dates,
    EXISTS (FROM files WHERE mercado = own.mercado AND archivo_fuente > own.archivo_fuente AND loaded < own.loaded)
        AS loaded_late
FROM files AS own
ASOF LEFT JOIN files AS previous ON own.mercado = previous.mercado AND own.archivo_fuente > previous.archivo_fuente
