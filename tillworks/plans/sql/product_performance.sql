SELECT product_id, product_name, category,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_quantity,
       sum(takings)::DECIMAL(38, 2) AS total_revenue,
       avg(takings)::DECIMAL(38, 9)::DECIMAL(38, 2) AS avg_revenue
FROM ($sold_lines) JOIN shop_products USING (product_id)
GROUP BY ALL
