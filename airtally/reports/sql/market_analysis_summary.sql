-- needs: top_sectors, top_brands, top_channel_groups, medium_cost_profile, daypart_cost_profile
SELECT min(fecha_emision) AS first_date, max(fecha_emision) AS last_date, count(*) AS spots,
    ifnull(sum(cost), 0) AS spend,
    (SELECT sum(top_sectors.spend) FROM top_sectors WHERE rank_no <= 2) / nullif(sum(cost), 0) AS top_two_sector_share,
    (SELECT sum(top_brands.spend) FROM top_brands WHERE rank_no <= 4) / nullif(sum(cost), 0) AS top_four_brand_share,
    (SELECT sum(top_brands.spend) FROM top_brands) / nullif(sum(cost), 0) AS top_ten_brand_share,
    (SELECT max(top_channel_groups.spots) FROM top_channel_groups) / count(*) AS top_group_share,
    (SELECT ratio_to_cable FROM medium_cost_profile WHERE medio = 'TELEVISION_ABIERTA') AS broadcast_to_cable,
    (SELECT ratio_to_day FROM daypart_cost_profile WHERE segmento_horario = 'Primetime') AS primetime_to_day,
    avg(IF(duracion_segundos <= 15, 1, 0)) AS up_to_15s_share,
    avg(IF(duracion_segundos <= 30, 1, 0)) AS up_to_30s_share
FROM valid_spots
