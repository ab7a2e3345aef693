SELECT DISTINCT customer_id, order_date
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
