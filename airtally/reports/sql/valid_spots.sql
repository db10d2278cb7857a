-- The mart's valid rows, with a `cost` that is never null.
-- needs: build_mart
SELECT *, ifnull(costo_usd_final, 0) AS cost FROM build_mart WHERE is_valid
