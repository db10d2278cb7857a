-- needs: impute_costs
SELECT spot.*, ifnull(entry.canal_normalizado, spot.canal_raw) AS canal_normalizado, entry.grupo_canal
FROM impute_costs AS spot
LEFT JOIN (SELECT DISTINCT ON (canal_raw, mercado) * FROM ref_canales ORDER BY ALL) AS entry USING (canal_raw, mercado)
