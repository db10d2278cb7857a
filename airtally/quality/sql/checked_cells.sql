-- One row per checked column and row of its model, with the value as text.
-- needs: declared_checks, stage_brasil, stage_mexico, unify_spots, build_mart
WITH model_rows (model, cells) AS (
    SELECT 'stage_brasil', to_json(stage_brasil) FROM stage_brasil
    UNION ALL SELECT 'stage_mexico', to_json(stage_mexico) FROM stage_mexico
    UNION ALL SELECT 'unify_spots', to_json(unify_spots) FROM unify_spots
    UNION ALL SELECT 'reconcile_audits', to_json(reconcile_audits) FROM reconcile_audits
    UNION ALL SELECT 'assign_daypart', to_json(assign_daypart) FROM assign_daypart
    UNION ALL SELECT 'impute_costs', to_json(impute_costs) FROM impute_costs
    UNION ALL SELECT 'normalize_channels', to_json(normalize_channels) FROM normalize_channels
    UNION ALL SELECT 'normalize_brands', to_json(normalize_brands) FROM normalize_brands
    UNION ALL SELECT 'build_mart', to_json(build_mart) FROM build_mart
)
SELECT model, column_name, json_extract_string(cells, column_name) AS cell, cell IS NULL AS is_missing,
    NOT list_contains(accepted, cell) AS is_unlisted
FROM declared_checks JOIN model_rows USING (model)
