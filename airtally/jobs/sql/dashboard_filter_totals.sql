-- needs: spots_per_setting
SELECT setting.*,
    count(*) AS total_spots,
    sum(ifnull(costo_usd_final, 0)) AS total_spend,
    total_spend / total_spots AS avg_cost_per_spot,
    sum(ifnull(duracion_segundos, 0)) / 3600 AS total_hours,
    count(DISTINCT marca_comercial) AS unique_brands,
    100 * (count(*) - count(costo_usd_real)) / count(*) AS pct_spots_estimated
FROM spots_per_setting
GROUP BY setting
