-- needs: build_mart
SELECT mercado, count(*) AS spots, count(*) FILTER (NOT is_valid) AS false_positives, false_positives / spots AS rate
FROM build_mart
GROUP BY mercado
