-- needs: valid_spots
SELECT count(*) AS total_spots,
    ifnull(sum(cost), 0) AS total_spend,
    avg(cost) AS avg_cost_per_spot,
    ifnull(sum(duracion_segundos), 0) / 3600 AS total_hours,
    count(DISTINCT marca_comercial) AS unique_brands,
    avg(IF(costo_usd_real IS NULL, 100, 0)) AS pct_spots_estimated
FROM valid_spots
