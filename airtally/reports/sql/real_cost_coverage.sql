-- needs: valid_spots
SELECT mercado, count(*) AS spots, count(costo_usd_real) AS real_spots, real_spots / spots AS spot_coverage,
    sum(ifnull(costo_usd_real, 0)) / nullif(sum(cost), 0) AS spend_coverage
FROM valid_spots
GROUP BY mercado
