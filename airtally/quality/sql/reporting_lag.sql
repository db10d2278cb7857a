-- needs: merge_spot_history, audit_file_coverage
WITH files AS (
    SELECT mercado, archivo_fuente AS first_file, file_date, min(file_date) OVER (PARTITION BY mercado) AS opening
    FROM audit_file_coverage
)
SELECT mercado, (file_date - fecha_emision)::INT AS lag_days, count(*) AS spots,
    sum(count(*)) OVER (PARTITION BY mercado ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY mercado)
        AS cumulative_share
FROM merge_spot_history JOIN files USING (mercado, first_file)
WHERE file_date IS NOT NULL AND fecha_emision >= opening - 1
GROUP BY mercado, lag_days
