WITH months AS (FROM ($monthly_revenue) WHERE month IS NOT NULL AND total_revenue IS NOT NULL)
SELECT month, total_revenue, previous_revenue,
       (100 * (total_revenue - previous_revenue) / nullif(previous_revenue, 0))
           ::DECIMAL(38, 9)::DECIMAL(38, 2) AS change_pct,
       sum(total_revenue) OVER (PARTITION BY year(month) ORDER BY month) AS year_to_date
FROM months LEFT JOIN (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, total_revenue AS previous_revenue FROM months
) USING (month)
