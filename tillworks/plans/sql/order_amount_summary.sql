WITH amounts AS (
    SELECT order_id, customer_id, order_amount AS amount,
           count(*) OVER (PARTITION BY order_amount) AS times
    FROM shop_orders
)
SELECT max(amount)::DECIMAL(38, 2) AS max_order,
       min(amount)::DECIMAL(38, 2) AS min_order,
       avg(amount)::DECIMAL(38, 9)::DECIMAL(38, 2) AS avg_order,
       median(amount::DOUBLE) AS median_order,
       stddev_samp(amount)::DECIMAL(38, 2) AS std_order,
       sum(amount)::DECIMAL(38, 2) AS total_order_value,
       count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       (100 * stddev_samp(amount) / nullif(avg(amount), 0))::DECIMAL(38, 2) AS cv_percent,
       first(amount ORDER BY times DESC, amount NULLS LAST) AS mode_order
FROM amounts
