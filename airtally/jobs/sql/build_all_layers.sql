-- needs: stage_brasil, stage_mexico, unify_spots, build_mart
SELECT 'staging' AS layer, 'stage_brasil' AS model, count(*) AS n_rows, 22 AS n_columns FROM stage_brasil
UNION ALL SELECT 'staging', 'stage_mexico', count(*), 23 FROM stage_mexico
UNION ALL SELECT 'intermediate', 'unify_spots', count(*), 29 FROM unify_spots
UNION ALL SELECT 'intermediate', 'reconcile_audits', count(*), 30 FROM reconcile_audits
UNION ALL SELECT 'intermediate', 'assign_daypart', count(*), 31 FROM assign_daypart
UNION ALL SELECT 'intermediate', 'impute_costs', count(*), 33 FROM impute_costs
UNION ALL SELECT 'intermediate', 'normalize_channels', count(*), 35 FROM normalize_channels
UNION ALL SELECT 'intermediate', 'normalize_brands', count(*), 36 FROM normalize_brands
UNION ALL SELECT 'marts', 'build_mart', count(*), 23 FROM build_mart
