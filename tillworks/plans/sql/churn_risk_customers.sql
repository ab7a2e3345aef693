SELECT customer_id, max(order_date) AS last_order_date,
       DATE '2024-12-31' - last_order_date AS days_inactive,
       count(DISTINCT order_id) AS order_count, sum(order_amount) AS total_spend,
       (SELECT min(email) FROM shop_customers WHERE customer_id = shop_orders.customer_id) AS email
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING last_order_date < DATE '2024-09-30'
