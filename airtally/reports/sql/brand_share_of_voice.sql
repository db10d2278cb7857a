-- needs: valid_spots
WITH daily AS (
    SELECT mercado, sector, marca_comercial, fecha_emision, sum(duracion_segundos)::BIGINT AS aired_seconds
    FROM valid_spots
    WHERE sector IS NOT NULL AND marca_comercial IS NOT NULL AND fecha_emision IS NOT NULL AND duracion_segundos > 0
    GROUP BY ALL
)
SELECT *,
    aired_seconds / sum(aired_seconds) OVER (PARTITION BY mercado, sector, fecha_emision) AS day_share,
    sum(aired_seconds) OVER brand_week / sum(aired_seconds) OVER sector_week AS week_share
FROM daily
WINDOW
    brand_week AS (
        PARTITION BY mercado, sector, marca_comercial ORDER BY fecha_emision RANGE INTERVAL 6 DAYS PRECEDING
    ),
    sector_week AS (PARTITION BY mercado, sector ORDER BY fecha_emision RANGE INTERVAL 6 DAYS PRECEDING)
