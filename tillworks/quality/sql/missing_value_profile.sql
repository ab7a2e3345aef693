SELECT table_name, column_name,
       count(is_cell) - count(cell) AS null_cells,
       count(*) FILTER (stripped = '') AS blank_cells,
       count(*) FILTER (stripped IN ($missing_markers)) AS marker_cells,
       count(*) FILTER (stripped NOT IN ('', $missing_markers) AND stripped <> cell)
           AS padded_cells,
       count(*) FILTER (stripped NOT IN ('', $missing_markers) AND stripped = cell) AS plain_cells
FROM information_schema.columns LEFT JOIN ($extract_cells) USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, column_name
