SELECT month, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       count(DISTINCT customer_id) FILTER (month = first_month) AS new_buyer_count,
       sum(order_amount) AS total_amount,
       avg(order_amount)::DECIMAL(38, 9)::DECIMAL(38, 2) AS avg_amount,
       count(*) FILTER (payment_method = 'COD') / order_count AS cod_share,
       count(*) FILTER (payment_method = 'Unknown') / order_count AS unknown_payment_share,
       count(*) FILTER (order_status = 'Pending') / order_count AS pending_share
FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM ($orders_by_month))
WHERE month IS NOT NULL
GROUP BY month
