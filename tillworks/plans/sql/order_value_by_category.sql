SELECT category, $takings_per_order AS avg_order_value
FROM ($sold_lines) JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY avg_order_value DESC NULLS FIRST, category NULLS LAST
