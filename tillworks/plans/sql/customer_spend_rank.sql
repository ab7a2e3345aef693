SELECT *, rank() OVER (ORDER BY total_spend DESC NULLS FIRST) AS rank
FROM (SELECT customer_id, sum(order_amount) AS total_spend FROM shop_orders GROUP BY ALL)
