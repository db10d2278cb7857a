-- needs: calibrate_market_factor
WITH spots AS (
    SELECT billed_mart.*, ifnull(market_factor, 1) AS market_factor
    FROM billed_mart LEFT JOIN calibrate_market_factor USING (mercado)
)
SELECT * EXCLUDE (billed_price),
    CASE
        WHEN costo_usd_real IS NOT NULL THEN 'real'
        WHEN billed_price IS NOT NULL THEN 'billed'
        WHEN costo_usd_estimado IS NOT NULL THEN 'adjusted'
        ELSE 'none'
    END AS cost_source,
    coalesce(costo_usd_real, billed_price, costo_usd_estimado * market_factor) AS costo_usd_ajustado
FROM spots
