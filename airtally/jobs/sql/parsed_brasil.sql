-- Every Brazilian raw row with its parsed values, and its place among the repeats of its key.
WITH split AS (
    SELECT *,
        string_split(IF(fecha SIMILAR TO '\d\d?/\d\d?/\d{4}', fecha, NULL), '/')::INT[] AS d,
        string_split(IF(hora SIMILAR TO '\d\d?:\d\d?:\d\d?', hora, NULL), ':')::INT[] AS t,
        row_number() OVER (
            PARTITION BY archivo_fuente, fecha, hora, emisora, marca, version, duracion ORDER BY report
        ) AS copy_no
    FROM raw_brasil AS report
)
SELECT * EXCLUDE (d, t) REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at),
    try(make_date(nullif(d[3], 0), d[2], d[1])) AS fecha_emision,
    IF(t[1] < 24 AND t[2] < 60 AND t[3] < 60, printf('%02d:%02d:%02d', t[1], t[2], t[3]), NULL) AS hora_emision,
    CASE lower(es_primera) WHEN 'true' THEN true WHEN 'false' THEN false END AS es_primera_emision
FROM split
