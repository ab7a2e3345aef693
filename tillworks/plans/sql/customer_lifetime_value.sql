SELECT customer_id, sum(takings)::DECIMAL(38, 2) AS lifetime_value
FROM ($sold_lines) JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY lifetime_value DESC NULLS FIRST, customer_id
