WITH active AS (
    SELECT DISTINCT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM ($orders_by_month)
    WHERE customer_id IS NOT NULL AND month IS NOT NULL
),
expected AS (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS due FROM active)
SELECT month, count(first_month) AS active_customers,
       count(*) FILTER (month = first_month) AS new_customers,
       count(first_month) FILTER (due) AS retained_customers,
       active_customers - new_customers - retained_customers AS returning_customers,
       count(*) FILTER (first_month IS NULL) AS lapsed_customers
FROM active FULL JOIN expected USING (customer_id, month)
GROUP BY month
HAVING active_customers > 0
