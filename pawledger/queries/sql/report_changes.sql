-- uses: keyed_lines, keyed_lines over changed_records
SELECT report, o.line_no AS old_line_no, n.line_no AS new_line_no, o.cells AS old_cells, n.cells AS new_cells,
    CASE WHEN o.cells IS NULL THEN 'insert' WHEN n.cells IS NULL THEN 'delete'
        WHEN o.cells != n.cells THEN 'update' ELSE 'unchanged' END AS action
FROM keyed_lines AS o FULL JOIN keyed_lines_over_changed_records AS n USING (report, key)
