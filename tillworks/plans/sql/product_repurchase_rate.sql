WITH buyers AS (
    SELECT product_id, list_sort(list(DISTINCT order_date)) AS dates, dates[2] - dates[1] AS wait
    FROM ($sold_lines)
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, customer_id
)
SELECT product_id, count(*) AS buyer_count, count(wait) AS repeat_buyer_count,
       (100 * count(wait) / count(*))::DECIMAL(38, 9)::DECIMAL(18, 2) AS repurchase_pct,
       avg(wait)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_days_to_repurchase
FROM buyers
GROUP BY ALL
