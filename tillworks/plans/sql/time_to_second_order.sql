WITH waits AS (
    SELECT list(order_date ORDER BY order_date) AS dates, dates[2] - dates[1] AS wait
    FROM ($order_days)
    GROUP BY customer_id
)
SELECT date_trunc('month', dates[1])::DATE AS first_month, count(*) AS customer_count,
       count(*) FILTER (wait <= 30) AS within_30_days,
       count(*) FILTER (wait <= 90) AS within_90_days,
       count(wait) AS ever_returned, median(wait) AS median_days
FROM waits
GROUP BY ALL
