-- needs: valid_spots
WITH brands AS (
    SELECT marca_comercial, count(*) AS spots, count(DISTINCT grupo_canal) AS n_groups
    FROM valid_spots
    WHERE marca_comercial IS NOT NULL
    GROUP BY ALL
),
main AS (
    SELECT marca_comercial, grupo_canal, count(*) AS spots, sum(cost) AS spend
    FROM valid_spots
    WHERE grupo_canal IS NOT NULL
    GROUP BY marca_comercial, grupo_canal
    QUALIFY row_number() OVER (PARTITION BY marca_comercial ORDER BY count(*) DESC, grupo_canal) = 1
)
SELECT brands.*, main.grupo_canal AS main_group, main.spots / brands.spots AS main_group_share,
    main.spend AS main_group_spend
FROM brands LEFT JOIN main USING (marca_comercial)
