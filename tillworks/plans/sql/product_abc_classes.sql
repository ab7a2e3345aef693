WITH products AS (
    SELECT product_id, coalesce(takings, 0) AS revenue, greatest(revenue, 0) AS earned,
           coalesce(listed, false) AS listed
    FROM (SELECT product_id, sum(takings) AS takings FROM ($sold_lines) GROUP BY product_id)
    FULL JOIN (SELECT DISTINCT product_id, true AS listed FROM shop_products) USING (product_id)
    WHERE product_id IS NOT NULL
),
ranked AS (
    SELECT *, sum(earned) OVER () AS overall,
           sum(earned) OVER (
               ORDER BY earned DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS ahead
    FROM products
)
SELECT product_id, revenue, earned / nullif(overall, 0) AS revenue_share,
       CASE WHEN earned = 0 OR ahead >= 0.95 * overall THEN 'C'
            WHEN ahead >= 0.8 * overall THEN 'B' ELSE 'A' END AS abc_class,
       listed
FROM ranked
