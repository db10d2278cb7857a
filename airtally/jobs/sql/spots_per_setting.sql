-- Every spot once for each setting of the five filters that selects it.
-- needs: build_mart
WITH spots AS (
    SELECT *,
        IF(is_valid, 'valid', 'false_positive') AS validity,
        ['0-15', '16-30', '31-45', '46-60', '61+'][
            1 + (duracion_segundos > 15)::INT + (duracion_segundos > 30)::INT
                + (duracion_segundos > 45)::INT + (duracion_segundos > 60)::INT
        ] AS duration_range
    FROM build_mart
)
SELECT spots.*,
    {mercado: a.choice, medio: b.choice, segmento_horario: c.choice, validity: d.choice, duration_range: e.choice}
        AS setting
FROM spots,
    unnest([spots.mercado, 'ALL']) AS a (choice),
    unnest([spots.medio, 'ALL']) AS b (choice),
    unnest([spots.segmento_horario, 'ALL']) AS c (choice),
    unnest([spots.validity, 'ALL']) AS d (choice),
    unnest([spots.duration_range, 'ALL']) AS e (choice)
