-- needs: reconcile_increment
SELECT mercado, archivo_dia1, archivo_dia2, edge_date,
    count(*) FILTER (status = 'confirmed') AS confirmed,
    count(*) FILTER (status = 'added') AS added,
    count(*) FILTER (status = 'slid_out') AS slid_out,
    count(*) FILTER (status = 'retracted') AS retracted,
    retracted / nullif(confirmed + retracted, 0) AS retraction_rate
FROM reconcile_increment
JOIN (SELECT DISTINCT mercado, archivo_fuente AS archivo_dia1, edge_date FROM spots_per_file)
    USING (mercado, archivo_dia1)
GROUP BY mercado, archivo_dia1, archivo_dia2, edge_date
