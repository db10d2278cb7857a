-- The mart with the price, if any, that the last bill of each airing states.
-- needs: build_mart
SELECT spot.*, IF(importe_usd > 0 AND isfinite(importe_usd), importe_usd, NULL) AS billed_price
FROM build_mart AS spot
LEFT JOIN (
    SELECT DISTINCT ON (mercado, fecha, hora, canal, marca) * FROM billed_spots ORDER BY billed_at DESC, bill_id DESC
) AS bill ON bill.mercado = spot.mercado AND fecha = strftime(fecha_emision, '%Y-%m-%d') AND hora = hora_emision
    AND canal = canal_raw AND marca = marca_raw
