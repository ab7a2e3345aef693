WITH fates AS (
    SELECT order_id,
           coalesce(min(order_status) FILTER (order_status IN ('Cancelled', 'Returned')), 'Kept')
               AS fate
    FROM shop_orders GROUP BY order_id
),
lines AS (
    SELECT *, quantity > 0 AS is_sale, is_sale AND fate = 'Cancelled' AS is_cancelled,
           fate = if(is_sale, 'Returned', 'Kept') AS is_return
    FROM ($priced_lines) JOIN fates USING (order_id)
    WHERE product_id IS NOT NULL AND takings IS NOT NULL
)
SELECT product_id,
       sum(if(is_sale, quantity, 0))::BIGINT AS gross_units,
       sum(if(is_cancelled, quantity, 0))::BIGINT AS cancelled_units,
       sum(if(is_return, abs(quantity::BIGINT), 0))::BIGINT AS returned_units,
       sum(if(is_sale, takings, 0)) AS gross_revenue,
       sum(if(is_cancelled, takings, 0)) AS cancelled_revenue,
       sum(if(is_return, takings * sign(quantity), 0)) AS returned_revenue,
       gross_revenue - cancelled_revenue - returned_revenue AS net_revenue,
       returned_units / nullif(gross_units - cancelled_units, 0) AS return_rate
FROM lines
GROUP BY product_id
