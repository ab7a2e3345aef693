WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers
    WHERE signup_date IS NOT NULL
)
SELECT cohort_month, month AS order_month,
       date_diff('month', cohort_month, month) + 1 AS month_number,
       count(DISTINCT customer_id) AS active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(38, 9)::DECIMAL(18, 2) AS retention_rate
FROM members JOIN ($orders_by_month) USING (customer_id)
GROUP BY cohort_month, cohort_size, month
