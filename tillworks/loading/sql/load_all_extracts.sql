SELECT table_name, 'loaded' AS status, count(content) AS rows_read, count(content) AS rows_written,
       coalesce(sum(len(content) - list_count(content)), 0)::BIGINT AS null_cells,
       NULL::TEXT AS error
FROM ($table_names) LEFT JOIN ($cleaned_rows) USING (table_name)
GROUP BY table_name
