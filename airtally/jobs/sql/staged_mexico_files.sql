-- The staging rules applied to all Mexican files.
-- needs: parsed_mexico
SELECT 'MEXICO' AS mercado, archivo_fuente, updated_at, fecha_emision, hora_emision, medio AS medio_raw,
    canal AS canal_raw, estacion_canal, grupo_estacion, grupo_comercial, localidad, cobertura, spot_tipo,
    marca AS marca_raw, producto, version, sector, sub_sector AS subsector, categoria,
    duracion_programada AS duracion_programada_segundos, seg_truncados AS segundos_truncados,
    duracion_programada - ifnull(seg_truncados, 0) AS duracion_segundos, NULL::DOUBLE AS costo_usd_real
FROM parsed_mexico
WHERE copy_no = 1
