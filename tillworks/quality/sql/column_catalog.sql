WITH cells AS (
    SELECT 'shop_customers' AS table_name, $row_cells FROM shop_customers
    UNION ALL SELECT 'shop_products', $row_cells FROM shop_products
    UNION ALL SELECT 'shop_orders', $row_cells FROM shop_orders
    UNION ALL SELECT 'shop_order_items', $row_cells FROM shop_order_items
    UNION ALL SELECT 'shop_reviews', $row_cells FROM shop_reviews
)
SELECT table_name, column_name, ordinal_position::BIGINT AS ordinal_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       true AS is_nullable, NULL::TEXT AS column_default,
       count(is_cell) AS row_count,
       count(is_cell) - count(cell) AS null_count,
       max(length(cell)) FILTER (data_type = 'VARCHAR') AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'shop_')
GROUP BY table_name, column_name, ordinal_position, data_type
