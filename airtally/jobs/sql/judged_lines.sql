-- Every inbox line with its market, audit file, fields and outcome. The outcome is null in a misnamed file.
WITH named AS (
    SELECT *,
        regexp_extract(file_name, '^mercado_(?:brasil|mexico)_(\d{8})\.csv$', 1) AS file_id,
        try_strptime(file_id, '%Y%m%d') IS NOT NULL AS accepted,
        [
            nullif(IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS field
    FROM inbox_lines
)
SELECT line_id, file_name, accepted, field,
    make_timestamp(epoch_us(received_at)) AS received_at,
    IF(accepted, upper(split_part(file_name, '_', 2)), NULL) AS mercado,
    IF(accepted, file_id, NULL) AS archivo_fuente,
    CASE
        WHEN NOT accepted THEN NULL
        WHEN coalesce(line_text, '') = '' THEN 'skipped'
        WHEN mercado = 'BRASIL' AND line_text = 'pais,fecha,hora,medio,emisora,red,operador,plaza,programa,evento,'
            || 'marca,producto,version,sector,subsector,agencia,duracion,valor_dolar,es_primera' THEN 'skipped'
        WHEN mercado = 'MEXICO' AND line_text = 'hora_gmt,medio,canal,estacion_canal,grupo_estacion,'
            || 'grupo_comercial,localidad,cobertura,spot_tipo,marca,producto,version,sector,sub_sector,categoria,'
            || 'duracion_programada,seg_truncados' THEN 'skipped'
        WHEN mercado = 'BRASIL' AND len(field) = 19
            AND coalesce(field[17], '0') SIMILAR TO '[+-]?\d+'
            AND try_cast(coalesce(field[18], '0') AS DOUBLE) IS NOT NULL THEN 'loaded'
        WHEN mercado = 'MEXICO' AND len(field) = 17
            AND coalesce(field[16], '0') SIMILAR TO '[+-]?\d+'
            AND coalesce(field[17], '0') SIMILAR TO '[+-]?\d+' THEN 'loaded'
        ELSE 'bad'
    END AS outcome
FROM named
