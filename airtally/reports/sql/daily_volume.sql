-- needs: valid_spots
WITH markets AS (
    SELECT mercado, min(min(fecha_emision)) OVER () AS first_date, max(max(fecha_emision)) OVER () AS last_date
    FROM valid_spots
    WHERE fecha_emision IS NOT NULL
    GROUP BY mercado
),
calendar AS (
    SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS fecha_emision, mercado FROM markets
)
SELECT fecha_emision, mercado, count(cost) AS spots
FROM calendar LEFT JOIN valid_spots USING (fecha_emision, mercado)
GROUP BY ALL
