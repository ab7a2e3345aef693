WITH bare AS (
    SELECT file_name, line_no,
           regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), '\r\z', '')
               AS line
    FROM order_file_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM bare
    WHERE line <> ''
),
checked AS (
    SELECT file_name, line_no, header, CASE
        WHEN header IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) > len(header) THEN 'extra_fields'
    END AS problem, if(problem IS NULL, fields, NULL) AS cells
    FROM split
    LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1) USING (file_name)
    WHERE line_no <> 1
)
SELECT file_name, line_no,
       cells[list_position(header, 'order_id')] AS order_id,
       cells[list_position(header, 'order_date')] AS order_date,
       cells[list_position(header, 'customer_id')] AS customer_id,
       cells[list_position(header, 'order_amount')] AS order_amount,
       cells[list_position(header, 'payment_method')] AS payment_method,
       cells[list_position(header, 'order_status')] AS order_status,
       problem
FROM checked
