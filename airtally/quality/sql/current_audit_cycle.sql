-- needs: unify_spots
SELECT mercado, min(archivo_fuente) AS archivo_dia1, max(archivo_fuente) AS archivo_dia2,
    first(fecha_emision ORDER BY archivo_fuente, fecha_emision) AS edge_date
FROM unify_spots
GROUP BY mercado
