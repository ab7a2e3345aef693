SELECT count(*) AS churned_customers
FROM (SELECT 1 FROM shop_orders GROUP BY customer_id HAVING max(order_date) < DATE '2024-09-30')
