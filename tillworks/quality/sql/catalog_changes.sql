WITH delivered AS ($load_products),
differing AS (
    (FROM shop_products EXCEPT FROM delivered) UNION (FROM delivered EXCEPT FROM shop_products)
)
SELECT product_id,
       CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_price, new_price, new_price::DECIMAL(38, 4) - old_price AS price_change
FROM (SELECT DISTINCT product_id FROM differing WHERE product_id IS NOT NULL)
LEFT JOIN (
    SELECT product_id, count(*) AS old_rows, max(price) AS old_price FROM shop_products GROUP BY ALL
) USING (product_id)
LEFT JOIN (
    SELECT product_id, count(*) AS new_rows, max(price) AS new_price FROM delivered GROUP BY ALL
) USING (product_id)
