-- needs: judged_lines
SELECT archivo_fuente, received_at AS updated_at,
    field[1] AS hora_gmt, field[2] AS medio, field[3] AS canal, field[4] AS estacion_canal,
    field[5] AS grupo_estacion, field[6] AS grupo_comercial, field[7] AS localidad, field[8] AS cobertura,
    field[9] AS spot_tipo, field[10] AS marca, field[11] AS producto, field[12] AS version, field[13] AS sector,
    field[14] AS sub_sector, field[15] AS categoria, field[16]::BIGINT AS duracion_programada,
    field[17]::BIGINT AS seg_truncados
FROM judged_lines
WHERE mercado = 'MEXICO' AND outcome = 'loaded'
