-- needs: judged_lines
SELECT archivo_fuente, received_at AS updated_at,
    field[1] AS pais, field[2] AS fecha, field[3] AS hora, field[4] AS medio, field[5] AS emisora, field[6] AS red,
    field[7] AS operador, field[8] AS plaza, field[9] AS programa, field[10] AS evento, field[11] AS marca,
    field[12] AS producto, field[13] AS version, field[14] AS sector, field[15] AS subsector, field[16] AS agencia,
    field[17]::BIGINT AS duracion, field[18]::DOUBLE AS valor_dolar, field[19] AS es_primera
FROM judged_lines
WHERE mercado = 'BRASIL' AND outcome = 'loaded'
