-- needs: reconcile_increment
SELECT * EXCLUDE (status, is_valid) FROM reconcile_increment WHERE status = 'retracted'
