-- needs: valid_spots
WITH timed AS (
    SELECT mercado, hour(hora_emision::TIME)::INT AS hour_of_day, cost FROM valid_spots WHERE hora_emision IS NOT NULL
),
grid AS (SELECT mercado, unnest(range(24))::INT AS hour_of_day FROM (SELECT DISTINCT mercado FROM timed))
SELECT mercado, hour_of_day,
    CASE WHEN hour_of_day < 2 OR hour_of_day > 17 THEN 'Primetime' WHEN hour_of_day < 8 THEN 'Greytime' ELSE 'Day' END
        AS segmento_horario,
    count(cost) AS spots,
    count(cost) / max(count(cost)) OVER (PARTITION BY mercado) AS intensity
FROM grid LEFT JOIN timed USING (mercado, hour_of_day)
GROUP BY mercado, hour_of_day
