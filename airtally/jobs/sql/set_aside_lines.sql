-- needs: judged_lines
SELECT line_id, judged.file_name, judged.received_at, line_text,
    CASE
        WHEN judged.file_name NOT SIMILAR TO 'mercado_(brasil|mexico)_\d{8}\.csv' THEN 'unknown file name'
        WHEN NOT accepted THEN 'no such date in file name'
        WHEN mercado = 'BRASIL' THEN CASE
            WHEN len(field) <> 19 THEN 'not 19 fields'
            WHEN field[17] NOT SIMILAR TO '[+-]?\d+' THEN 'unreadable number in duracion'
            ELSE 'unreadable number in valor_dolar'
        END
        WHEN len(field) <> 17 THEN 'not 17 fields'
        WHEN field[16] NOT SIMILAR TO '[+-]?\d+' THEN 'unreadable number in duracion_programada'
        ELSE 'unreadable number in seg_truncados'
    END AS reason
FROM judged_lines AS judged JOIN inbox_lines USING (line_id)
WHERE NOT accepted OR outcome = 'bad'
