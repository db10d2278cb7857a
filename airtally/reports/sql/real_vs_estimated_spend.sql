-- needs: valid_spots
SELECT mercado,
    sum(ifnull(costo_usd_real, 0)) AS real_spend,
    sum(IF(costo_usd_real IS NULL, cost, 0)) AS estimated_spend,
    sum(cost) AS spend,
    estimated_spend / nullif(spend, 0) AS estimated_share
FROM valid_spots
GROUP BY mercado
