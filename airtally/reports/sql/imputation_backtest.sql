-- needs: assign_daypart
WITH estimated AS (
    SELECT medio, segmento_horario, costo_usd_real,
        coalesce(
            IF(medio IS NULL, NULL, coalesce(avg(costo_usd_real) OVER level_1, avg(costo_usd_real) OVER level_2)),
            avg(costo_usd_real) OVER level_3
        ) AS estimate
    FROM assign_daypart
    WHERE is_valid AND costo_usd_real IS NOT NULL AND segmento_horario IS NOT NULL
    WINDOW
        level_1 AS (
            PARTITION BY segmento_horario, medio, mercado
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ),
        level_2 AS (
            PARTITION BY segmento_horario, medio
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ),
        level_3 AS (
            PARTITION BY segmento_horario ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )
)
SELECT medio, segmento_horario, count(*) AS tested, avg(abs(estimate - costo_usd_real)) AS mean_abs_error,
    sum(abs(estimate - costo_usd_real)) / sum(abs(costo_usd_real)) AS relative_error
FROM estimated
WHERE estimate IS NOT NULL
GROUP BY ALL
