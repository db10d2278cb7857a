-- needs: build_mart, apply_lookup_edits
WITH resolved AS (
    SELECT spot.*,
        ifnull(channel.nombre, canal_raw) AS new_channel, channel.grupo AS new_group,
        ifnull(brand.nombre, marca_raw) AS new_brand
    FROM build_mart AS spot
    LEFT JOIN apply_lookup_edits AS channel
        ON channel.tabla = 'ref_canales' AND channel.nombre_raw = canal_raw AND channel.mercado = spot.mercado
    LEFT JOIN apply_lookup_edits AS brand ON brand.tabla = 'ref_marcas' AND brand.nombre_raw = marca_raw
)
SELECT * EXCLUDE (new_channel, new_group, new_brand)
    REPLACE (new_channel AS canal_normalizado, new_group AS grupo_canal, new_brand AS marca_comercial),
    new_channel IS DISTINCT FROM resolved.canal_normalizado
        OR new_group IS DISTINCT FROM resolved.grupo_canal
        OR new_brand IS DISTINCT FROM resolved.marca_comercial AS relabelled
FROM resolved
