SELECT month, count(*) AS line_count, sum(takings)::DECIMAL(38, 2) AS total_revenue
FROM ($sold_lines)
GROUP BY ALL
