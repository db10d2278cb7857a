-- needs: staged_mexico_files
SELECT *
FROM staged_mexico_files
WHERE archivo_fuente IN (SELECT DISTINCT archivo_fuente FROM raw_mexico ORDER BY 1 DESC LIMIT 2)
