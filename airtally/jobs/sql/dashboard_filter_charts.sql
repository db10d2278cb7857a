-- needs: spots_per_setting
WITH spots AS (SELECT *, ifnull(costo_usd_final, 0) AS cost FROM spots_per_setting),
contenders (setting, panel, label, figure) AS (
    SELECT setting, 'top_brands', marca_comercial, sum(cost) FROM spots GROUP BY ALL
    UNION ALL SELECT setting, 'top_sectors', sector, sum(cost) FROM spots GROUP BY ALL
    UNION ALL SELECT setting, 'top_channels', canal_normalizado, count(*) FROM spots GROUP BY ALL
    UNION ALL SELECT setting, 'top_channel_groups', grupo_canal, count(*) FROM spots GROUP BY ALL
),
split AS (
    SELECT setting, mercado, sum(ifnull(costo_usd_real, 0)) AS real_spend,
        sum(IF(costo_usd_real IS NULL, cost, 0)) AS estimated_spend,
        estimated_spend / nullif(real_spend + estimated_spend, 0) AS estimated_share
    FROM spots
    GROUP BY setting, mercado
),
figures (setting, panel, label, sublabel, metric_value) AS (
    SELECT setting, 'spend_by_market_daypart', mercado, segmento_horario, sum(cost) FROM spots GROUP BY ALL
    UNION ALL
    SELECT setting, 'medium_mix', medio, NULL, count(*) / sum(count(*)) OVER (PARTITION BY setting)
    FROM spots GROUP BY setting, medio
    UNION ALL
    SELECT setting, 'duration_mix', duration_range, NULL, count(*) / sum(count(*)) OVER (PARTITION BY setting)
    FROM spots GROUP BY setting, duration_range
    UNION ALL
    SELECT setting, 'daily_volume', mercado, fecha_emision::VARCHAR, count(*)
    FROM spots WHERE fecha_emision IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT setting, 'hourly_heatmap', mercado, hora_emision[:2]::INT::VARCHAR, count(*)
    FROM spots WHERE hora_emision IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT setting, panel, label, NULL, figure FROM contenders WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY setting, panel ORDER BY round(figure, 2) DESC, label) <= 10
    UNION ALL
    SELECT setting, 'real_vs_estimated_spend', mercado, part, figure
    FROM split UNPIVOT INCLUDE NULLS (figure FOR part IN (real_spend, estimated_spend, estimated_share))
)
SELECT setting.*, panel, label, sublabel, metric_value FROM figures
