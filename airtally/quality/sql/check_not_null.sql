-- needs: build_mart
SELECT column_name, mercado, archivo_fuente, fecha_emision, hora_emision, canal_raw, marca_raw, version,
    duracion_segundos
FROM (
    SELECT *, to_json(spot) AS cells,
        unnest([
            'mercado', 'archivo_fuente', 'fecha_emision', 'hora_emision', 'segmento_horario', 'medio', 'canal_raw',
            'canal_normalizado', 'marca_raw', 'marca_comercial', 'duracion_segundos', 'costo_usd_final', 'is_valid'
        ]) AS column_name
    FROM build_mart AS spot
)
WHERE json_extract_string(cells, column_name) IS NULL
