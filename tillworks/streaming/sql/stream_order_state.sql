SELECT order_id, order_date, customer_id, order_amount, payment_method, order_status,
       change_id AS last_change_id
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
