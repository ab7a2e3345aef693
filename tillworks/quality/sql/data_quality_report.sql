WITH per_table AS (
    SELECT table_name,
           count(ids) - count(ids[1]) AS null_key,
           count(ids[1]) - count(DISTINCT ids[1]) AS repeated_key,
           count(*) FILTER (list_max([length(id) FOR id IN ids]) > 50) AS long_id
    FROM (SELECT 'shop_' || table_name AS table_name FROM ($table_names))
    LEFT JOIN ($loaded_rows) USING (table_name)
    GROUP BY table_name
),
of_customers AS (
    SELECT 'shop_customers' AS table_name,
           count(*) FILTER (length(gender) > 10) AS long_gender,
           count(email) FILTER (name IS NULL) AS name_repairable,
           count(*) FILTER (coalesce(name, email) IS NULL) AS name_unrepairable
    FROM shop_customers
),
foreign_keys(child_table, child_column) AS (
    VALUES ('shop_orders', 'customer_id'), ('shop_order_items', 'order_id'),
           ('shop_order_items', 'product_id'), ('shop_reviews', 'order_id'),
           ('shop_reviews', 'customer_id')
)
FROM per_table UNPIVOT (violations FOR "rule" IN (null_key, repeated_key, long_id))
UNION ALL
FROM of_customers
UNPIVOT (violations FOR "rule" IN (long_gender, name_repairable, name_unrepairable))
UNION ALL
SELECT child_table, 'orphan_' || child_column, coalesce(sum(row_count), 0)::BIGINT
FROM foreign_keys LEFT JOIN ($foreign_key_orphans) USING (child_table, child_column)
GROUP BY ALL
