-- The timed spots, each with the start of its commercial break.
-- needs: timed_spots
WITH gaps AS (
    SELECT *,
        starts - max(ends) OVER (
            PARTITION BY mercado, canal_normalizado, localidad
            ORDER BY starts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS silence
    FROM timed_spots
)
SELECT *,
    max(IF(silence <= INTERVAL 10 SECONDS, NULL, starts))
        OVER (PARTITION BY mercado, canal_normalizado, localidad ORDER BY starts) AS break_starts
FROM gaps
