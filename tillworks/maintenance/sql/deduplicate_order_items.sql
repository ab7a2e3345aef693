SELECT *, count(*) OVER same_id AS source_rows, count(DISTINCT line) OVER same_id > 1 AS conflicting
FROM shop_order_items AS line
WHERE order_item_id IS NOT NULL
WINDOW same_id AS (PARTITION BY order_item_id)
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY list_count([order_id, product_id, quantity::TEXT, unit_price::TEXT]) DESC,
             order_id, product_id, quantity, unit_price
) = 1
