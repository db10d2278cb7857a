-- needs: valid_spots
WITH ranges AS (
    SELECT IF(duracion_segundos IS NULL, NULL, least(greatest(ceil(duracion_segundos / 15), 1), 5))::INT AS range_no,
        count(*) AS spots
    FROM valid_spots
    GROUP BY ALL
)
SELECT ['0-15', '16-30', '31-45', '46-60', '61+'][range_no] AS duration_range, spots,
    spots / sum(spots) OVER () AS spot_share,
    (SELECT sum(spots) FROM ranges WHERE range_no <= own.range_no) / sum(spots) OVER () AS cumulative_share
FROM ranges AS own
