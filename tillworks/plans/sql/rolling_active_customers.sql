WITH idle AS (
    SELECT today, min(today - order_date) AS idle_days
    FROM (SELECT DISTINCT order_date AS today FROM ($order_days))
    JOIN ($order_days) ON order_date <= today
    GROUP BY today, customer_id
)
SELECT today AS order_date,
       count(*) FILTER (idle_days = 0) AS buyers,
       count(*) FILTER (idle_days < 30) AS active_30_days,
       count(*) FILTER (idle_days < 90) AS active_90_days,
       count(*) FILTER (idle_days >= 90) AS lapsed_customers
FROM idle
GROUP BY ALL
