WITH classified AS (
    SELECT table_name, column_name, CASE
        WHEN regexp_full_match(stripped, '[+-]?[0-9]+') THEN 'integer'
        WHEN regexp_full_match(stripped, $decimal_number) THEN 'number'
        WHEN [stripped].apply($to_date)[1] IS NOT NULL THEN 'date'
        ELSE 'text'
    END AS kind
    FROM ($extract_cells)
    WHERE stripped NOT IN ('', $missing_markers)
)
SELECT table_name, column_name,
       count(*) FILTER (kind = 'integer') AS integer_cells,
       count(*) FILTER (kind = 'number') AS number_cells,
       count(*) FILTER (kind = 'date') AS date_cells,
       count(*) FILTER (kind = 'text') AS text_cells,
       CASE count(kind)
           WHEN 0 THEN 'empty'
           WHEN integer_cells THEN 'integer'
           WHEN integer_cells + number_cells THEN 'number'
           WHEN date_cells THEN 'date'
           ELSE 'text'
       END AS strict_type,
       CASE
           WHEN count(kind) = 0 THEN 'empty'
           WHEN integer_cells >= 0.9 * count(kind) THEN 'integer'
           WHEN integer_cells + number_cells >= 0.9 * count(kind) THEN 'number'
           WHEN date_cells >= 0.9 * count(kind) THEN 'date'
           ELSE 'text'
       END AS likely_type
FROM information_schema.columns LEFT JOIN classified USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, column_name
