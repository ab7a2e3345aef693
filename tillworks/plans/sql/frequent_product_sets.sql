WITH RECURSIVE contents AS (
    SELECT *, count(DISTINCT order_id) OVER () AS all_baskets FROM ($basket_contents)
),
frequent AS (
    SELECT DISTINCT order_id, []::TEXT[] AS product_ids, all_baskets AS baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id), baskets
    FROM frequent JOIN contents USING (order_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(5, baskets / 1000)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS basket_count,
       basket_count / baskets AS support
FROM frequent
WHERE len(product_ids) > 1
GROUP BY product_ids, baskets
