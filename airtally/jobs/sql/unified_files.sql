-- The staged rows of all files of both markets. `file_age` is 1 for a market's newest file.
-- needs: staged_brasil_files, staged_mexico_files
WITH codes (mercado, medio_raw, listed) AS (
    VALUES ('BRASIL', 'TC', 'TELEVISION_CABLE'),
        ('BRASIL', 'TV', 'TELEVISION_ABIERTA'),
        ('BRASIL', 'RD', 'RADIO_FM'),
        ('MEXICO', 'Televisión de Paga', 'TELEVISION_CABLE'),
        ('MEXICO', 'Televisión Abierta Nacional', 'TELEVISION_ABIERTA'),
        ('MEXICO', 'Televisión Abierta Local', 'TELEVISION_ABIERTA'),
        ('MEXICO', 'Radio - FM', 'RADIO_FM'),
        ('MEXICO', 'Radio - AM', 'RADIO_AM')
)
SELECT mercado, archivo_fuente, updated_at, fecha_emision, hora_emision, medio_raw,
    IF(
        mercado = 'BRASIL' AND medio_raw = 'RD' AND (canal_raw ILIKE '% am%' OR canal_raw = 'RADIO ITATIAIA BH'),
        'RADIO_AM',
        coalesce(listed, 'UNMAPPED_' || mercado || '_' || medio_raw)
    ) AS medio,
    canal_raw, localidad, spot_tipo, marca_raw, producto, version, sector, subsector, duracion_segundos,
    costo_usd_real, red, operador, programa, agencia, es_primera_emision, estacion_canal, grupo_estacion,
    grupo_comercial, cobertura, categoria, duracion_programada_segundos, segundos_truncados,
    dense_rank() OVER (PARTITION BY mercado ORDER BY archivo_fuente DESC) AS file_age
FROM (FROM staged_brasil_files UNION ALL BY NAME FROM staged_mexico_files)
LEFT JOIN codes USING (mercado, medio_raw)
