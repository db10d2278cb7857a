-- needs: valid_spots
WITH aired AS (
    SELECT * REPLACE (ifnull(version, '') AS version)
    FROM valid_spots
    WHERE marca_comercial IS NOT NULL AND fecha_emision IS NOT NULL
),
numbered AS (
    SELECT *,
        fecha_emision - dense_rank() OVER (PARTITION BY mercado, marca_comercial, version ORDER BY fecha_emision)::INT
            AS flight
    FROM aired
)
SELECT mercado, marca_comercial, version, min(fecha_emision) AS first_date, max(fecha_emision) AS last_date,
    count(*) AS spots, count(DISTINCT canal_normalizado) AS channels, sum(cost) AS spend
FROM numbered
GROUP BY mercado, marca_comercial, version, flight
