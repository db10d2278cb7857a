-- needs: dictionary_entries, build_mart
WITH keys AS (
    SELECT tabla, mercado, nombre_raw, has_key, count(*) AS n_entries, count(DISTINCT (nombre, grupo)) AS n_variants
    FROM dictionary_entries
    GROUP BY ALL
),
used AS (
    SELECT *,
        IF(
            tabla = 'ref_marcas',
            (SELECT count(*) FROM build_mart WHERE marca_raw = nombre_raw),
            (SELECT count(*) FROM build_mart WHERE canal_raw = nombre_raw AND mercado = keys.mercado)
        ) AS spots
    FROM keys
)
SELECT * EXCLUDE (has_key),
    CASE
        WHEN NOT has_key THEN 'null_key'
        WHEN n_variants > 1 THEN 'conflicting'
        WHEN n_entries > 1 THEN 'repeated'
        WHEN spots = 0 THEN 'unused'
        ELSE 'ok'
    END AS status
FROM used
