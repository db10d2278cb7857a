-- needs: assign_daypart
WITH donors AS (
    SELECT * FROM assign_daypart WHERE is_valid AND costo_usd_real IS NOT NULL AND segmento_horario IS NOT NULL
),
prices AS (
    SELECT 1 AS fallback_level, mercado, medio, segmento_horario, count(*) AS donors, avg(costo_usd_real) AS avg_cost
    FROM donors WHERE medio IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 2, NULL, medio, segmento_horario, count(*), avg(costo_usd_real)
    FROM donors WHERE medio IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 3, NULL, NULL, segmento_horario, count(*), avg(costo_usd_real) FROM donors GROUP BY ALL
),
chosen AS (
    SELECT (
        SELECT arg_min(price, fallback_level)
        FROM prices AS price
        WHERE segmento_horario = spot.segmento_horario
            AND (fallback_level > 2 OR medio = spot.medio) AND (fallback_level > 1 OR mercado = spot.mercado)
    ) AS source
    FROM assign_daypart AS spot
    WHERE costo_usd_real IS NULL
)
SELECT *, (SELECT count(*) FROM chosen WHERE source IS NOT DISTINCT FROM price) AS imputed_spots
FROM prices AS price
