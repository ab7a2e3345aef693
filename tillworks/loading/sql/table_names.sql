SELECT unnest(['customers', 'products', 'orders', 'order_items', 'reviews']) AS table_name
