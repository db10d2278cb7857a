-- needs: build_mart
WITH RECURSIVE spellings AS (
    SELECT mercado, canal_raw, canal_normalizado, count(*) AS spots,
        row_number() OVER (ORDER BY canal_raw, mercado) AS id,
        regexp_replace(translate(upper(canal_raw), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇÑ', 'AAAAEEIOOOUUCN'), '[^A-Z0-9]', '', 'g') AS folded
    FROM build_mart
    WHERE canal_raw IS NOT NULL
    GROUP BY mercado, canal_raw, canal_normalizado
),
links AS (
    SELECT a.id AS relative, b.id AS further FROM spellings AS a JOIN spellings AS b USING (canal_normalizado)
    UNION
    SELECT a.id, b.id FROM spellings AS a JOIN spellings AS b USING (folded) WHERE folded <> ''
),
related AS (
    SELECT id, id AS relative FROM spellings
    UNION
    SELECT id, further FROM related JOIN links USING (relative)
)
SELECT own.mercado, own.canal_raw, own.canal_normalizado, own.spots, min(other.canal_raw) AS family,
    count(*) AS family_size
FROM spellings AS own JOIN related USING (id) JOIN spellings AS other ON other.id = relative
GROUP BY ALL
