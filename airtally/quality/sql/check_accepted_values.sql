-- needs: checked_cells
SELECT model, column_name, cell AS bad_value, count(*) AS n_rows FROM checked_cells WHERE is_unlisted GROUP BY ALL
