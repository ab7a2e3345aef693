WITH cells AS (FROM raw_orders)
SELECT [order_id].apply($to_id)[1] AS order_id,
       [order_date].apply($to_date)[1] AS order_date,
       [customer_id].apply($to_id)[1] AS customer_id,
       [order_amount].apply($to_money)[1] AS order_amount,
       if(order_status = 'Shipped', 'COD', coalesce(payment_method, 'Unknown')) AS payment_method,
       coalesce(order_status, if(payment_method = 'COD', 'Shipped', 'Pending')) AS order_status
FROM ($present_text)
