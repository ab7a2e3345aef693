-- One row per cell of the five extracts.
SELECT *, regexp_replace(cell, $surrounding_white_space, '', 'g') AS stripped
FROM (
    SELECT 'raw_customers' AS table_name, $row_cells FROM raw_customers
    UNION ALL SELECT 'raw_products', $row_cells FROM raw_products
    UNION ALL SELECT 'raw_orders', $row_cells FROM raw_orders
    UNION ALL SELECT 'raw_order_items', $row_cells FROM raw_order_items
    UNION ALL SELECT 'raw_reviews', $row_cells FROM raw_reviews
)
