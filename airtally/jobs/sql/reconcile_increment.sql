-- needs: spots_per_file
WITH files AS (SELECT DISTINCT mercado, archivo_fuente, file_age, edge_date FROM spots_per_file),
judged AS (
    SELECT older.archivo_fuente AS archivo_dia1, newer.archivo_fuente AS archivo_dia2, report.spot,
        CASE
            WHEN count(*) = 2 THEN 'confirmed'
            WHEN max(report.archivo_fuente) = newer.archivo_fuente THEN 'added'
            WHEN max(report.fecha_emision) = max(older.edge_date) THEN 'slid_out'
            ELSE 'retracted'
        END AS status
    FROM files AS newer
    JOIN files AS older ON older.mercado = newer.mercado AND older.file_age = newer.file_age + 1
    JOIN spots_per_file AS report
        ON report.mercado = newer.mercado AND report.file_age IN (older.file_age, newer.file_age)
    GROUP BY 1, 2, 3
)
SELECT spot.mercado, archivo_dia1, archivo_dia2, spot.* EXCLUDE (mercado), status, status <> 'retracted' AS is_valid
FROM judged
