SELECT order_item_id, order_id, product_id, quantity, unit_price, takings AS line_revenue,
       order_date, month AS order_month, customer_id, payment_method, order_status,
       category, country, state
FROM ($priced_lines)
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM ($orders_by_month) ORDER BY ALL) USING (order_id)
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM shop_products ORDER BY ALL) USING (product_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM shop_customers ORDER BY ALL) USING (customer_id)
