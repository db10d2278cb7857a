-- needs: checked_cells
WITH cells AS (SELECT * FROM declared_checks LEFT JOIN checked_cells USING (model, column_name)),
counted AS (
    SELECT model, column_name, 'not_null' AS check_name, count(*) FILTER (is_missing) AS failures
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(*) FILTER (is_unlisted)
    FROM cells WHERE accepted IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'max_distinct_values', (count(DISTINCT cell) > 2)::BIGINT
    FROM cells WHERE model LIKE 'stage%' AND column_name = 'archivo_fuente' GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM counted
