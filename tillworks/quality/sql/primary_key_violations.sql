SELECT table_name, ids[1] AS key_value, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM ($loaded_rows)
GROUP BY table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
