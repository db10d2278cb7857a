-- The staging rules applied to all Brazilian files.
-- needs: parsed_brasil
SELECT 'BRASIL' AS mercado, archivo_fuente, updated_at, pais, fecha_emision, hora_emision, medio AS medio_raw,
    emisora AS canal_raw, red, operador, plaza AS localidad, programa, evento AS spot_tipo, marca AS marca_raw,
    producto, version, sector, subsector, agencia, duracion AS duracion_segundos,
    IF(valor_dolar <> 0, valor_dolar, NULL) AS costo_usd_real, es_primera_emision
FROM parsed_brasil
WHERE copy_no = 1
