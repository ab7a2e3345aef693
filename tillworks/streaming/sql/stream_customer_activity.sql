SELECT customer_id, count(*) AS frequency, sum(order_amount) AS monetary,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       DATE '2024-12-31' - last_order_date AS recency,
       coalesce(last_order_date < DATE '2024-09-30', false) AS churned
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
