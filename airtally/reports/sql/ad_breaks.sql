-- needs: spots_in_breaks
SELECT mercado, canal_normalizado, localidad, break_starts::DATE AS start_date,
    strftime(break_starts, '%H:%M:%S') AS start_time, date_diff('second', break_starts, max(ends)) AS length_seconds,
    count(*) AS spots, count(DISTINCT marca_comercial) AS brands, sum(cost) AS spend
FROM spots_in_breaks
GROUP BY mercado, canal_normalizado, localidad, break_starts
