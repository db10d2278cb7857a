-- needs: parsed_brasil, parsed_mexico
WITH reported (mercado, fecha_emision, hora_emision, channel, brand, version, seconds) AS (
    SELECT 'BRASIL', fecha_emision, hora_emision, emisora, marca, version, duracion FROM parsed_brasil
    UNION ALL
    SELECT 'MEXICO', fecha_emision, hora_emision, canal, marca, version, duracion_programada FROM parsed_mexico
)
SELECT mercado, fecha_emision, hour(hora_emision::TIME)::INT AS hour_of_day, count(*) AS reports,
    count(DISTINCT (hora_emision, channel, brand, ifnull(version, ''), seconds)) AS spots
FROM reported
WHERE fecha_emision IS NOT NULL AND hora_emision IS NOT NULL
GROUP BY ALL
