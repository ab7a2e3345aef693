SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id) AS place,
       product_id, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month, category), 0) AS category_share
FROM (
    SELECT month, category, product_id, sum(takings) AS revenue
    FROM ($sold_lines) JOIN shop_products USING (product_id)
    WHERE month IS NOT NULL AND takings IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
