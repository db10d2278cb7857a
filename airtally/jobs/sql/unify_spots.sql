-- needs: unified_files
SELECT * EXCLUDE (file_age)
FROM unified_files
WHERE file_age <= 2
