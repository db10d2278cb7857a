-- needs: spots_in_breaks
WITH present AS (
    SELECT DISTINCT mercado, canal_normalizado, localidad, break_starts, sector, marca_comercial FROM spots_in_breaks
)
SELECT mercado, sector, a.marca_comercial AS brand_a, b.marca_comercial AS brand_b, count(*) AS shared_breaks,
    count(DISTINCT canal_normalizado) AS channels
FROM present AS a JOIN present AS b USING (mercado, canal_normalizado, localidad, break_starts, sector)
WHERE a.marca_comercial < b.marca_comercial
GROUP BY ALL
