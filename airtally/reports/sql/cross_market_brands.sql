-- needs: valid_spots
WITH per_market AS (
    SELECT marca_comercial, mercado, count(*) AS spots, sum(cost) AS spend FROM valid_spots GROUP BY ALL
)
SELECT marca_comercial, brasil.spots AS brasil_spots, mexico.spots AS mexico_spots, brasil.spend AS brasil_spend,
    mexico.spend AS mexico_spend, mexico.spots / (brasil.spots + mexico.spots) AS mexico_spot_share
FROM per_market AS brasil JOIN per_market AS mexico USING (marca_comercial)
WHERE brasil.mercado = 'BRASIL' AND mexico.mercado = 'MEXICO'
