-- needs: normalize_brands
SELECT mercado, archivo_fuente, fecha_emision, hora_emision, segmento_horario, medio, canal_raw, canal_normalizado,
    grupo_canal, localidad, spot_tipo, marca_raw, marca_comercial, producto, version, sector, subsector,
    duracion_segundos, costo_usd_real, costo_usd_estimado, costo_usd_final, is_valid, updated_at
FROM normalize_brands
