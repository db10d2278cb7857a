-- needs: judged_lines
SELECT file_name, received_at, accepted, mercado, archivo_fuente, count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'bad') AS bad_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    received_at > min(received_at) OVER (PARTITION BY file_name) AS is_repeat
FROM judged_lines
GROUP BY file_name, received_at, accepted, mercado, archivo_fuente
