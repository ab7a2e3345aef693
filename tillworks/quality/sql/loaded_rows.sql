-- The rows of all five loaded tables as lists of text, and which of their cells are ids.
SELECT 'shop_customers' AS table_name,
       [unpack(COLUMNS(*)::TEXT)] AS content, [*COLUMNS('_id')] AS ids
FROM shop_customers
UNION ALL SELECT 'shop_products', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM shop_products
UNION ALL SELECT 'shop_orders', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM shop_orders
UNION ALL SELECT 'shop_reviews', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM shop_reviews
UNION ALL
SELECT 'shop_order_items', [unpack(COLUMNS(*)::TEXT)], [*COLUMNS('_id')] FROM shop_order_items
