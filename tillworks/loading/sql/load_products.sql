WITH cells AS (FROM raw_products)
SELECT [product_id].apply($to_id)[1] AS product_id,
       product_name, category,
       [price].apply($to_money)[1] AS price,
       [cost].apply($to_money)[1] AS cost
FROM ($present_text)
