SELECT product_id, max(order_date) AS last_sold_date,
       DATE '2024-12-31' - last_sold_date AS days_unsold, count(DISTINCT order_id) AS order_count
FROM shop_products LEFT JOIN (FROM ($sold_lines) WHERE order_date IS NOT NULL) USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) FILTER (order_date >= DATE '2024-09-30') = 0
