-- needs: normalize_channels
SELECT *,
    ifnull((SELECT min(marca_comercial) FROM ref_marcas WHERE marca_raw = spot.marca_raw), marca_raw) AS marca_comercial
FROM normalize_channels AS spot
