-- The extract loses nothing.
-- needs: build_mart
SELECT * FROM build_mart
