SELECT customer_id, avg(gap)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_days_between_orders
FROM (
    SELECT *, date_diff('day', lag(order_date) OVER history, order_date) AS gap
    FROM shop_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
)
GROUP BY ALL
HAVING count(*) > 1 AND count(order_date) > 0
ORDER BY avg_days_between_orders NULLS LAST, customer_id NULLS FIRST
