WITH buyers AS (
    SELECT customer_id, name, recency, frequency, monetary,
           row_number() OVER (ORDER BY customer_id, name NULLS LAST) AS tie
    FROM shop_customers JOIN (
        SELECT customer_id, min(DATE '2024-12-31' - order_date) AS recency,
               sum(order_amount) AS monetary, count(*) AS frequency
        FROM shop_orders GROUP BY ALL
    ) USING (customer_id)
)
SELECT * EXCLUDE (tie),
       ntile(5) OVER by_recency AS r_score,
       ntile(5) OVER by_frequency AS f_score,
       ntile(5) OVER by_spend AS m_score
FROM buyers
WINDOW by_recency AS (ORDER BY recency DESC NULLS FIRST, tie),
       by_frequency AS (ORDER BY frequency, tie),
       by_spend AS (ORDER BY monetary NULLS LAST, tie)
