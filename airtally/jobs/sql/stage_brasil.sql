-- needs: staged_brasil_files
SELECT *
FROM staged_brasil_files
WHERE archivo_fuente IN (SELECT DISTINCT archivo_fuente FROM raw_brasil ORDER BY 1 DESC LIMIT 2)
