-- Every column that must not be null, by model, and the values it accepts if those are checked too.
WITH listed (model, with_core, more) AS (
    VALUES ('stage_brasil', true, ['medio_raw']),
        ('stage_mexico', true, ['medio_raw', 'duracion_programada_segundos']),
        ('unify_spots', true, ['medio_raw', 'medio']),
        ('reconcile_audits', true, ['medio', 'is_valid']),
        ('assign_daypart', false, ['fecha_emision', 'hora_emision', 'is_valid', 'segmento_horario']),
        ('impute_costs', false, ['costo_usd_final']),
        ('normalize_channels', false, ['canal_raw', 'canal_normalizado']),
        ('normalize_brands', false, ['marca_raw', 'marca_comercial']),
        (
            'build_mart', true,
            ['segmento_horario', 'medio', 'canal_normalizado', 'marca_comercial', 'costo_usd_final', 'is_valid']
        )
),
named AS (
    SELECT model,
        unnest(['mercado'] || more || IF(
            with_core,
            ['archivo_fuente', 'fecha_emision', 'hora_emision', 'canal_raw', 'marca_raw', 'duracion_segundos'],
            []
        )) AS column_name
    FROM listed
)
SELECT *,
    CASE
        WHEN column_name = 'mercado' AND model LIKE 'stage%' THEN [upper(model[7:])]
        WHEN column_name = 'mercado' AND model IN ('unify_spots', 'reconcile_audits', 'build_mart')
            THEN ['BRASIL', 'MEXICO']
        WHEN column_name = 'medio' THEN ['TELEVISION_CABLE', 'TELEVISION_ABIERTA', 'RADIO_FM', 'RADIO_AM']
        WHEN column_name = 'segmento_horario' THEN ['Primetime', 'Day', 'Greytime']
    END AS accepted
FROM named
