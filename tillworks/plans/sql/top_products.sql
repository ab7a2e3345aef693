FROM ($product_performance)
ORDER BY total_revenue DESC NULLS FIRST, product_id, product_name NULLS LAST, category NULLS LAST
LIMIT 10
