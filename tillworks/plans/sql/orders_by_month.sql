SELECT *, date_trunc('month', order_date)::DATE AS month FROM shop_orders
