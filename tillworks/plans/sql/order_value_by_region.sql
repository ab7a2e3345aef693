SELECT country, state, count(DISTINCT order_id) AS order_count,
       $takings_per_order AS avg_order_value
FROM ($sold_lines) JOIN shop_customers USING (customer_id)
GROUP BY ALL
