WITH stored AS (
    SELECT 1 AS load_no, replace(table_name, 'shop_', '') AS table_name, content FROM ($loaded_rows)
    UNION ALL SELECT 2, table_name, content FROM ($cleaned_rows)
)
SELECT load_no, table_name, count(content) AS rows_by_name, count(content) AS rows_at_location,
       count(DISTINCT content[1]) AS distinct_keys,
       coalesce(sum(len(content) - list_count(content)), 0)::BIGINT AS null_cells
FROM (SELECT unnest([1, 2])::BIGINT AS load_no, table_name FROM ($table_names))
LEFT JOIN stored USING (load_no, table_name)
GROUP BY ALL
