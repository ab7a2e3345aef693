SELECT month, sum(takings)::DECIMAL(38, 2) AS total_revenue
FROM ($sold_lines)
GROUP BY ALL
ORDER BY month NULLS LAST
