WITH records AS ($parse_order_files),
headers AS (
    SELECT file_name, regexp_replace(line, '^\x{FEFF}|\r\z', '', 'g') AS header
    FROM order_file_lines WHERE line_no = 1
),
counts AS (
    SELECT file_name, count(*) AS records, count(problem) AS broken,
           min(line_no) FILTER (problem IS NOT NULL) AS first_line,
           arg_min(problem, line_no) AS first_problem,
           sum([if(text IN ('', $missing_markers), NULL, text)].apply($to_money)[1]) AS amount
    FROM (
        SELECT *, regexp_replace(order_amount, $surrounding_white_space, '', 'g') AS text
        FROM records
    )
    GROUP BY file_name
),
files AS (
    SELECT *, coalesce(
               header <> '' AND regexp_full_match(header || ',', '(("([^"]|"")*"|[^",]*),)+'), false
           ) AS has_header,
           has_header AND first_line IS NULL AS sound
    FROM (SELECT DISTINCT file_name FROM order_file_lines)
    LEFT JOIN headers USING (file_name) LEFT JOIN counts USING (file_name)
)
SELECT file_name, if(sound, 'loaded', 'failed') AS status,
       coalesce(records, 0) AS rows_read, coalesce(broken, 0) AS broken_rows,
       if(sound, rows_read, 0) AS rows_written,
       if(has_header, first_line, 1) AS first_broken_line,
       if(sound, coalesce(amount, 0), 0) AS total_amount,
       if(has_header, replace(first_problem, '_', ' '), 'bad header') || ' in line '
           || first_broken_line AS error
FROM files
