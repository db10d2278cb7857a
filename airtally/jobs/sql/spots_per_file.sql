-- One unified row per file and spot, with its key as `spot` and the file's earliest airing date.
-- needs: unified_files
SELECT *,
    struct_pack(
        mercado, fecha_emision, hora_emision, canal_raw, marca_raw,
        version := ifnull(version, ''),
        key_duration := IF(mercado = 'BRASIL', duracion_segundos, duracion_programada_segundos)
    ) AS spot,
    min(fecha_emision) OVER (PARTITION BY mercado, archivo_fuente) AS edge_date
FROM unified_files AS report
QUALIFY row_number() OVER (PARTITION BY spot, archivo_fuente ORDER BY report) = 1
