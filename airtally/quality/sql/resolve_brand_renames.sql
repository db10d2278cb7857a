-- needs: valid_spots
WITH RECURSIVE renamings AS (
    SELECT marca_raw AS name, min(marca_comercial) AS successor
    FROM ref_marcas
    GROUP BY ALL
    HAVING successor <> marca_raw
),
aired AS (
    SELECT marca_raw, count(*) AS spots, sum(cost) AS spend FROM valid_spots WHERE marca_raw IS NOT NULL GROUP BY ALL
),
walks AS (
    SELECT marca_raw, marca_raw AS name, [marca_raw] AS visited FROM aired
    UNION ALL
    SELECT marca_raw, successor, list_append(visited, successor)
    FROM walks JOIN renamings USING (name)
    WHERE NOT list_contains(visited, successor)
),
finished AS (SELECT * FROM walks ANTI JOIN renamings USING (name))
SELECT marca_raw, name AS final_brand, (len(visited) - 1)::INT AS hops, name IS NULL AS in_ring, spots, spend
FROM aired LEFT JOIN finished USING (marca_raw)
