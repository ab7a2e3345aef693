SELECT order_id, coalesce(headers, 0) AS header_rows, coalesce(lines, 0) AS line_rows,
       header_amount, line_amount, header_amount - line_amount AS difference,
       CASE
           WHEN headers IS NULL THEN 'no_header'
           WHEN lines IS NULL THEN 'no_lines'
           WHEN difference IS NULL THEN 'no_amount'
           WHEN abs(difference) > 0.01 THEN 'mismatch'
       END AS finding
FROM (
    SELECT order_id, count(*) AS headers, sum(order_amount) AS header_amount
    FROM shop_orders GROUP BY ALL
) FULL JOIN (
    SELECT order_id, count(*) AS lines, sum(takings) AS line_amount
    FROM ($priced_lines) GROUP BY ALL
) USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
