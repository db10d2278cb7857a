-- needs: judged_lines
SELECT line_id, mercado, archivo_fuente, received_at AS updated_at,
    field[IF(mercado = 'BRASIL', 5, 3)] AS canal,
    field[IF(mercado = 'BRASIL', 11, 10)] AS marca,
    field[IF(mercado = 'BRASIL', 13, 12)] AS version,
    field[IF(mercado = 'BRASIL', 17, 16)]::BIGINT AS duracion
FROM judged_lines
WHERE outcome = 'loaded'
