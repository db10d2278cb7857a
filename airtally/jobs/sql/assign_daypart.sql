-- needs: reconcile_audits
SELECT *,
    CASE
        WHEN hora_emision < '02' OR hora_emision >= '18' THEN 'Primetime'
        WHEN hora_emision < '08' THEN 'Greytime'
        WHEN hora_emision < '18' THEN 'Day'
    END AS segmento_horario
FROM reconcile_audits
