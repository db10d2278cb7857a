-- needs: spots_per_file
SELECT * EXCLUDE (file_age, spot, edge_date),
    (file_age = 1 OR fecha_emision = edge_date) IS TRUE AS is_valid,
    min(archivo_fuente) OVER reports AS first_file,
    count(*) OVER reports AS n_files
FROM spots_per_file
WINDOW reports AS (PARTITION BY spot)
QUALIFY file_age = min(file_age) OVER reports
