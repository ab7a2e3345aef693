WITH purged AS (
    SELECT customer_id FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    GROUP BY ALL HAVING max(order_date) < DATE '2023-01-01'
),
their_orders AS (SELECT order_id FROM shop_orders SEMI JOIN purged USING (customer_id)),
counted(table_name, rows_before, rows_deleted) AS (
    SELECT 'shop_customers', count(*), count(*) FILTER (customer_id IN (FROM purged))
    FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', count(*), count(*) FILTER (customer_id IN (FROM purged)) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', count(*), count(*) FILTER (order_id IN (FROM their_orders))
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_reviews', count(*),
           count(*) FILTER (order_id IN (FROM their_orders) OR customer_id IN (FROM purged))
    FROM shop_reviews
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
