-- needs: build_mart
SELECT *
FROM build_mart
WHERE is_valid AND mercado = 'BRASIL' AND medio = 'TELEVISION_CABLE' AND segmento_horario = 'Primetime'
    AND duracion_segundos BETWEEN 16 AND 30
