SELECT avg(if(is_regular, 100, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS pct_repeat_buyers
FROM (SELECT count(DISTINCT order_id) > 3 AS is_regular FROM shop_orders GROUP BY customer_id)
