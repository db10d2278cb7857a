-- The rows of both dictionaries in one shape.
SELECT 'ref_canales' AS tabla, mercado, canal_raw AS nombre_raw, canal_normalizado AS nombre, grupo_canal AS grupo,
    mercado IS NOT NULL AND canal_raw IS NOT NULL AS has_key
FROM ref_canales
UNION ALL
SELECT 'ref_marcas', NULL, marca_raw, marca_comercial, NULL, marca_raw IS NOT NULL
FROM ref_marcas
