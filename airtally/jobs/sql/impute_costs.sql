-- needs: assign_daypart
WITH donors AS (SELECT *, costo_usd_real AS cost FROM assign_daypart WHERE is_valid),
estimated AS (
    SELECT *,
        coalesce(
            (
                SELECT avg(cost) FROM donors
                WHERE segmento_horario = spot.segmento_horario AND medio = spot.medio AND mercado = spot.mercado
            ),
            (SELECT avg(cost) FROM donors WHERE segmento_horario = spot.segmento_horario AND medio = spot.medio),
            (SELECT avg(cost) FROM donors WHERE segmento_horario = spot.segmento_horario)
        ) AS costo_usd_estimado
    FROM assign_daypart AS spot
)
SELECT *, ifnull(costo_usd_real, costo_usd_estimado) AS costo_usd_final FROM estimated
