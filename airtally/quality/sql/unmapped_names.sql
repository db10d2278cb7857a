-- needs: valid_spots
SELECT 'channel' AS kind, mercado, canal_raw AS nombre_raw, count(*) AS spots, sum(cost) AS spend
FROM valid_spots ANTI JOIN ref_canales USING (canal_raw, mercado)
WHERE canal_raw IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'brand', mercado, marca_raw, count(*), sum(cost)
FROM valid_spots ANTI JOIN ref_marcas USING (marca_raw)
WHERE marca_raw IS NOT NULL
GROUP BY ALL
