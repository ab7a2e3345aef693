SELECT *,
       order_count / sum(order_count) OVER () AS joint_probability,
       order_count / sum(order_count) OVER (PARTITION BY payment_method) AS status_given_payment,
       order_count / sum(order_count) OVER (PARTITION BY order_status) AS payment_given_status
FROM (SELECT payment_method, order_status, count(*) AS order_count FROM shop_orders GROUP BY ALL)
