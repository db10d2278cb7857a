-- needs: billed_mart
WITH spots AS (
    SELECT *, costo_usd_real IS NULL AND billed_price + costo_usd_estimado IS NOT NULL AS matched
    FROM billed_mart
    WHERE is_valid
),
factors AS (
    SELECT mercado, count(*) FILTER (matched) AS matched_spots,
        ifnull(sum(billed_price) FILTER (matched), 0) AS billed_spend,
        ifnull(sum(costo_usd_estimado) FILTER (matched), 0) AS matched_estimate,
        IF(matched_estimate > 0, billed_spend / matched_estimate, 1) AS market_factor
    FROM spots
    GROUP BY mercado
)
SELECT factors.*, sum(ifnull(costo_usd_final, 0)) AS spend,
    sum(coalesce(costo_usd_real, billed_price, costo_usd_estimado * market_factor, 0)) AS adjusted_spend
FROM factors JOIN spots USING (mercado)
GROUP BY ALL
