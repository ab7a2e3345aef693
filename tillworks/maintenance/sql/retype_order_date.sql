SELECT * REPLACE (
    [regexp_replace(order_date, $surrounding_white_space, '', 'g')].apply($to_date)[1] AS order_date
)
FROM raw_orders
