-- needs: spots_per_file
SELECT DISTINCT ON (spot) * EXCLUDE (file_age, spot, edge_date),
    (file_age = 1 OR fecha_emision = edge_date) IS TRUE AS is_valid
FROM spots_per_file
WHERE file_age <= 2
ORDER BY file_age
