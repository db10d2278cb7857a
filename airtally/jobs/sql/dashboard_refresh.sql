-- needs: dashboard_scorecards, false_positive_rate, spend_by_market_daypart, medium_mix, duration_mix, daily_volume
-- needs: hourly_heatmap, top_brands, top_sectors, top_channels, top_channel_groups, real_vs_estimated_spend
SELECT 'false_positive_rate' AS panel, mercado AS label, NULL::VARCHAR AS sublabel, rate AS metric_value
FROM false_positive_rate
UNION ALL SELECT 'spend_by_market_daypart', mercado, segmento_horario, spend FROM spend_by_market_daypart
UNION ALL SELECT 'medium_mix', medio, NULL, spot_share FROM medium_mix
UNION ALL SELECT 'duration_mix', duration_range, NULL, spot_share FROM duration_mix
UNION ALL SELECT 'daily_volume', mercado, fecha_emision::VARCHAR, spots FROM daily_volume
UNION ALL SELECT 'hourly_heatmap', mercado, hour_of_day::VARCHAR, spots FROM hourly_heatmap
UNION ALL SELECT 'top_brands', marca_comercial, NULL, spend FROM top_brands
UNION ALL SELECT 'top_sectors', sector, NULL, spend FROM top_sectors
UNION ALL SELECT 'top_channels', canal_normalizado, NULL, spots FROM top_channels
UNION ALL SELECT 'top_channel_groups', grupo_canal, NULL, spots FROM top_channel_groups
UNION ALL
SELECT 'real_vs_estimated_spend', mercado, part, figure
FROM real_vs_estimated_spend UNPIVOT INCLUDE NULLS (figure FOR part IN (real_spend, estimated_spend, estimated_share))
UNION ALL
SELECT 'dashboard_scorecards', card, NULL, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM dashboard_scorecards) UNPIVOT INCLUDE NULLS (figure FOR card IN (COLUMNS(*)))
