SELECT month, category, country,
       grouping(month) = 1 AS all_months,
       grouping(category) = 1 AS all_categories,
       grouping(country) = 1 AS all_countries,
       coalesce(sum(takings), 0) AS revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS buyer_count
FROM ($sold_lines)
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY CUBE (month, category, country)
HAVING count(*) > 0
