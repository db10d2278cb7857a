-- needs: timed_spots
SELECT *
FROM (
    SELECT mercado, canal_normalizado, localidad, fecha_emision, hora_emision, duracion_segundos, marca_raw, version,
        (
            SELECT count(*) - 1
            FROM timed_spots
            WHERE mercado = own.mercado AND canal_normalizado = own.canal_normalizado AND localidad = own.localidad
                AND starts < own.ends AND own.starts < ends
        ) AS n_overlaps
    FROM timed_spots AS own
)
WHERE n_overlaps > 0
