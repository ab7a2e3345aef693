WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
        FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
),
monthly AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) + 1 AS month_number, cohort_size,
           coalesce(sum(order_amount), 0) AS revenue
    FROM members JOIN ($orders_by_month) USING (customer_id)
    WHERE month >= cohort_month
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_revenue,
       (cumulative_revenue / cohort_size)::DECIMAL(38, 9)::DECIMAL(38, 2) AS cumulative_per_customer
FROM monthly
