-- needs: spots_per_file
SELECT unnest(spot),
    older.costo_usd_real AS old_cost, newer.costo_usd_real AS new_cost,
    older.duracion_segundos AS old_seconds, newer.duracion_segundos AS new_seconds,
    older.sector AS old_sector, newer.sector AS new_sector
FROM spots_per_file AS older JOIN spots_per_file AS newer USING (spot)
WHERE older.file_age = 2 AND newer.file_age = 1
    AND (old_cost, old_seconds, old_sector) IS DISTINCT FROM (new_cost, new_seconds, new_sector)
