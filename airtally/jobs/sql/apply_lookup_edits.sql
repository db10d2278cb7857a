-- needs: dictionary_entries
WITH edits AS (
    SELECT * FROM ref_edits WHERE tabla = 'ref_canales' AND mercado IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS mercado, NULL AS grupo_nuevo) FROM ref_edits WHERE tabla = 'ref_marcas'
),
deciding AS (
    SELECT DISTINCT ON (tabla, mercado, nombre_raw) *
    FROM edits
    WHERE accion IN ('upsert', 'delete') AND nombre_raw IS NOT NULL
    ORDER BY edited_at DESC, edit_id DESC
),
entries AS (
    SELECT DISTINCT ON (tabla, mercado, nombre_raw) * FROM dictionary_entries WHERE has_key ORDER BY nombre, grupo
)
SELECT tabla, mercado, nombre_raw, nombre_nuevo AS nombre, grupo_nuevo AS grupo, edit_id AS last_edit_id
FROM deciding
WHERE accion = 'upsert'
UNION ALL
SELECT tabla, mercado, nombre_raw, nombre, grupo, NULL
FROM entries
ANTI JOIN deciding ON entries.tabla = deciding.tabla AND entries.nombre_raw = deciding.nombre_raw
    AND entries.mercado IS NOT DISTINCT FROM deciding.mercado
