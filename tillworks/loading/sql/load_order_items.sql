WITH cells AS (FROM raw_order_items)
SELECT [order_item_id].apply($to_id)[1] AS order_item_id,
       [order_id].apply($to_id)[1] AS order_id,
       [product_id].apply($to_id)[1] AS product_id,
       [quantity].apply($to_quantity)[1] AS quantity,
       [unit_price].apply($to_money)[1] AS unit_price
FROM ($present_text)
