WITH orphaned(child_table, child_column, missing_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'shop_reviews', 'customer_id', customer_id
    FROM shop_reviews ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'shop_reviews', 'order_id', order_id
    FROM shop_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
)
SELECT *, count(*) AS row_count FROM orphaned WHERE missing_id IS NOT NULL GROUP BY ALL
