-- needs: reconcile_increment
SELECT mercado, fecha_emision, hora_emision, canal_raw, marca_raw, version, key_duration, archivo_dia2 AS dropped_in,
    lead(archivo_dia2) OVER (
        PARTITION BY mercado, fecha_emision, hora_emision, canal_raw, marca_raw, version, key_duration
        ORDER BY archivo_dia2
    ) AS returned_in
FROM reconcile_increment
QUALIFY status IN ('retracted', 'slid_out') AND returned_in IS NOT NULL
