-- needs: ranked_brands
WITH scenarios AS (
    SELECT factor_pct, marca_comercial, sum(IF(mercado = 'MEXICO', cost * factor_pct / 100, cost)) AS spend
    FROM (SELECT *, unnest([50, 75, 100, 125, 150]) AS factor_pct FROM valid_spots)
    GROUP BY ALL
)
SELECT factor_pct,
    row_number() OVER by_spend::INT AS rank_no,
    marca_comercial, scenarios.spend, ranked_brands.rank_no AS base_rank
FROM scenarios JOIN ranked_brands USING (marca_comercial)
WINDOW by_spend AS (PARTITION BY factor_pct ORDER BY round(scenarios.spend, 2) DESC, marca_comercial)
QUALIFY row_number() OVER by_spend <= 10
