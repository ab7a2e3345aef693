-- The rows of all five cleaned extracts as lists of text, and which of their cells are ids.
SELECT 'customers' AS table_name, [unpack(COLUMNS(*)::TEXT)] AS content, [*COLUMNS('_id')] AS ids
FROM ($load_customers)
UNION ALL SELECT 'products', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM ($load_products)
UNION ALL SELECT 'orders', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM ($load_orders)
UNION ALL SELECT 'reviews', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM ($load_reviews)
UNION ALL
SELECT 'order_items', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM ($load_order_items)
