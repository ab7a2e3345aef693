WITH merged_customers AS (
    WITH delivered AS (SELECT DISTINCT * FROM ($load_customers) WHERE customer_id IS NOT NULL)
    FROM shop_customers ANTI JOIN delivered USING (customer_id) UNION ALL FROM delivered
),
merged_products AS (
    WITH delivered AS (SELECT DISTINCT * FROM ($load_products) WHERE product_id IS NOT NULL)
    FROM shop_products ANTI JOIN delivered USING (product_id) UNION ALL FROM delivered
),
merged_orders AS (
    WITH delivered AS (SELECT DISTINCT * FROM ($load_orders) WHERE order_id IS NOT NULL)
    FROM shop_orders ANTI JOIN delivered USING (order_id) UNION ALL FROM delivered
),
merged_order_items AS (
    WITH delivered AS (SELECT DISTINCT * FROM ($load_order_items) WHERE order_item_id IS NOT NULL)
    FROM shop_order_items ANTI JOIN delivered USING (order_item_id) UNION ALL FROM delivered
),
old AS (SELECT replace(table_name, 'shop_', '') AS name, content[1] AS key FROM ($loaded_rows)),
new AS (SELECT table_name AS name, content[1] AS key, content FROM ($cleaned_rows)),
counts AS (
    SELECT table_name, (SELECT count(*) FROM old WHERE name = table_name) AS rows_before,
           (SELECT count(*) FROM old SEMI JOIN new USING (name, key) WHERE name = table_name)
               AS rows_removed,
           (SELECT count(DISTINCT content) FROM new WHERE name = table_name AND key IS NOT NULL)
               AS rows_added,
           (SELECT count(*) FROM new WHERE name = table_name AND key IS NULL) AS rows_set_aside
    FROM ($table_names)
)
SELECT table_name AS object_name, rows_before - rows_removed + rows_added AS row_count,
       rows_removed, rows_added, rows_set_aside, NULL::DECIMAL(38, 4) AS control_total
FROM counts
UNION ALL (
    -- No control total depends on the as-of day.
    WITH shop_customers AS (FROM merged_customers), shop_products AS (FROM merged_products),
         shop_orders AS (FROM merged_orders), shop_order_items AS (FROM merged_order_items)
    SELECT view_name, row_count, NULL, NULL, NULL, control_total FROM ($publish_dashboard_views)
)
