-- needs: valid_spots
WITH folded AS (
    SELECT name,
        regexp_replace(translate(upper(name), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇÑ', 'AAAAEEIOOOUUCN'), '[^A-Z0-9]', '', 'g') AS text
    FROM (SELECT marca_raw AS name FROM valid_spots UNION SELECT marca_comercial FROM ref_marcas)
    WHERE text <> ''
),
spellings AS (
    SELECT marca_raw, text, count(*) AS spots
    FROM valid_spots AS spot JOIN folded ON name = marca_raw
    WHERE NOT EXISTS (FROM ref_marcas AS entry WHERE name IN (entry.marca_raw, entry.marca_comercial))
    GROUP BY ALL
),
candidates AS (SELECT * FROM folded WHERE name IN (SELECT marca_comercial FROM ref_marcas))
SELECT DISTINCT ON (marca_raw) marca_raw, name AS suggested_brand,
    levenshtein(spellings.text, candidates.text)::INT AS distance, spots
FROM spellings JOIN candidates ON levenshtein(spellings.text, candidates.text) <= 2
ORDER BY distance, name
