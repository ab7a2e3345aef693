WITH changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
    FROM order_changes
)
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT shop_orders.*, NULL::BIGINT AS change_id, NULL AS valid_from, valid_to
    FROM shop_orders LEFT JOIN (
        SELECT order_id, min(changed_at) AS valid_to FROM changes GROUP BY order_id
    ) USING (order_id)
    UNION ALL
    SELECT order_id, order_date, customer_id, order_amount, payment_method, order_status, change_id,
           changed_at, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
    FROM changes
    QUALIFY change_type <> 'delete'
)
