-- needs: valid_spots
SELECT canal_raw, regexp_matches(upper(canal_raw), ' FM(\PL|$)') AS says_fm, count(*) AS spots,
    count(*) - count(costo_usd_real) AS imputed_spots, sum(cost) AS spend
FROM valid_spots
WHERE mercado = 'BRASIL' AND medio = 'RADIO_AM' AND canal_raw <> 'RADIO ITATIAIA BH'
    AND NOT regexp_matches(upper(canal_raw), ' AM(\PL|$)')
GROUP BY canal_raw
