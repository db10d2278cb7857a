-- needs: reconcile_increment
WITH flags AS (
    SELECT * FROM reconcile_increment QUALIFY archivo_dia2 = max(archivo_dia2) OVER (PARTITION BY mercado)
),
compared AS (
    SELECT gone.* EXCLUDE (archivo_dia1, archivo_dia2, status, is_valid), came.status AS successor,
        [
            gone.key_duration IS DISTINCT FROM came.key_duration, gone.hora_emision IS DISTINCT FROM came.hora_emision,
            gone.marca_raw IS DISTINCT FROM came.marca_raw, gone.canal_raw IS DISTINCT FROM came.canal_raw,
            gone.version IS DISTINCT FROM came.version
        ] AS differs,
        abs(date_diff('second', gone.hora_emision::TIME, came.hora_emision::TIME)) AS shift
    FROM flags AS gone
    LEFT JOIN (FROM flags WHERE status = 'added') AS came
        ON came.mercado = gone.mercado AND came.fecha_emision IS NOT DISTINCT FROM gone.fecha_emision
    WHERE gone.status = 'retracted'
)
SELECT * EXCLUDE (successor, differs, shift),
    ['duration_changed', 'time_shifted', 'brand_changed', 'channel_changed', 'version_changed', 'withdrawn'][
        min(IF(
            successor IS NOT NULL AND list_sum(differs::INT[]) = 1 AND (NOT differs[2] OR shift <= 2),
            list_position(differs, true),
            6
        ))
    ] AS cause
FROM compared
GROUP BY ALL
