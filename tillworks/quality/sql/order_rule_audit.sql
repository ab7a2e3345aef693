WITH cells AS (FROM raw_orders)
SELECT payment_method AS payment_before,
       order_status AS status_before,
       if(order_status = 'Shipped', 'COD', coalesce(payment_method, 'Unknown')) AS payment_after,
       coalesce(order_status, if(payment_method = 'COD', 'Shipped', 'Pending')) AS status_after,
       [payment_before, status_before] IS DISTINCT FROM [payment_after, status_after] AS changed,
       count(*) AS order_count,
       sum([order_amount].apply($to_money)[1]) AS total_amount
FROM ($present_text)
GROUP BY payment_method, order_status
