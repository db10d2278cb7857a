-- Every Mexican raw row with its parsed values, and its place among the repeats of its key.
WITH timed AS (
    SELECT *,
        try_strptime(hora_gmt[:19], '%Y-%m-%d %H:%M:%S') AS lenient,
        IF(lenient::VARCHAR = hora_gmt[:19], lenient, NULL) AS aired,
        row_number() OVER (
            PARTITION BY archivo_fuente, hora_gmt, canal, marca, version, duracion_programada ORDER BY report
        ) AS copy_no
    FROM raw_mexico AS report
)
SELECT * EXCLUDE (lenient, aired) REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at),
    aired::DATE AS fecha_emision,
    strftime(aired, '%H:%M:%S') AS hora_emision
FROM timed
