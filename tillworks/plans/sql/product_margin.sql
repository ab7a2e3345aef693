SELECT product_id, sum(quantity)::BIGINT AS units, sum(takings) AS revenue,
       sum(cost::DECIMAL(28, 4) * quantity) AS total_cost, revenue - total_cost AS margin,
       (100 * margin / nullif(revenue, 0))::DECIMAL(38, 9)::DECIMAL(38, 2) AS margin_pct,
       count(*) FILTER (unit_price < cost) AS below_cost_lines
FROM ($priced_lines) JOIN shop_products USING (product_id)
WHERE takings IS NOT NULL AND cost IS NOT NULL
GROUP BY product_id
