-- The valid spots that can be placed on a feed's time line.
-- needs: valid_spots
SELECT *, fecha_emision + hora_emision::TIME AS starts, starts + to_seconds(duracion_segundos) AS ends
FROM valid_spots
WHERE canal_normalizado IS NOT NULL AND localidad IS NOT NULL AND starts IS NOT NULL AND duracion_segundos > 0
