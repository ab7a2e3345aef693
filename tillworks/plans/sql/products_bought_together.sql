WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER () AS all_baskets
    FROM ($basket_contents)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       basket_count / a.baskets AS confidence_a_to_b,
       basket_count / b.baskets AS confidence_b_to_a,
       basket_count * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.all_baskets
HAVING basket_count >= 3
