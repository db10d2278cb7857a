-- needs: parsed_brasil, parsed_mexico
WITH lost (mercado, archivo_fuente, column_name, raw_value) AS (
    SELECT 'BRASIL', archivo_fuente, 'fecha', fecha FROM parsed_brasil WHERE fecha_emision IS NULL
    UNION ALL SELECT 'BRASIL', archivo_fuente, 'hora', hora FROM parsed_brasil WHERE hora_emision IS NULL
    UNION ALL
    SELECT 'BRASIL', archivo_fuente, 'es_primera', es_primera FROM parsed_brasil WHERE es_primera_emision IS NULL
    UNION ALL SELECT 'MEXICO', archivo_fuente, 'hora_gmt', hora_gmt FROM parsed_mexico WHERE fecha_emision IS NULL
)
SELECT *, count(*) AS n_rows FROM lost WHERE raw_value IS NOT NULL GROUP BY ALL
