WITH measured AS (
    SELECT customer_id, as_of, max(order_date - as_of)::DECIMAL(38, 4) AS recency,
           count(*)::DECIMAL(38, 4) AS frequency, coalesce(sum(order_amount), 0) AS monetary
    FROM (SELECT *, unnest([DATE '2023-12-31', DATE '2024-12-31']) AS as_of FROM shop_orders)
    SEMI JOIN shop_customers USING (customer_id)
    WHERE order_date <= as_of
    GROUP BY ALL
),
scored AS (
    SELECT *, ntile(5) OVER (PARTITION BY measure, as_of ORDER BY amount, customer_id) AS score
    FROM measured UNPIVOT (amount FOR measure IN (recency, frequency, monetary))
)
SELECT *, count(*) AS customer_count
FROM (
    SELECT measure, max(score) FILTER (year(as_of) = 2023) AS score_before,
           max(score) FILTER (year(as_of) = 2024) AS score_after
    FROM scored
    GROUP BY measure, customer_id
)
GROUP BY ALL
