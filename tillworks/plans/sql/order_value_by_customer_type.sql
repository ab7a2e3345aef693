WITH typed AS (
    SELECT order_id, customer_id, CASE
        WHEN customer_id IS NULL THEN 'unknown'
        WHEN count(DISTINCT order_id) OVER (PARTITION BY customer_id) > 3 THEN 'repeat'
        ELSE 'occasional'
    END AS customer_type
    FROM shop_orders
)
SELECT customer_type, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count, $takings_per_order AS avg_order_value
FROM typed JOIN ($priced_lines) USING (order_id)
GROUP BY ALL
