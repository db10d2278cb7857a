-- needs: reconcile_increment
SELECT mercado, archivo_dia1, archivo_dia2, fecha_emision, count(*) AS retracted
FROM reconcile_increment
WHERE status = 'retracted' AND archivo_dia2 SIMILAR TO '\d{8}'
    AND fecha_emision < try_strptime(archivo_dia2, '%Y%m%d')::DATE - 14
GROUP BY ALL
