WITH reviewed AS (
    FROM shop_reviews JOIN (
        SELECT order_id, min(order_date) AS placed, list_distinct(list(customer_id)) AS buyers
        FROM shop_orders GROUP BY ALL
    ) USING (order_id)
)
SELECT 'order_before_signup' AS finding, order_id AS row_id, customer_id AS parent_id,
       joined - order_date AS days_early
FROM shop_orders JOIN (
    SELECT customer_id, min(signup_date) AS joined FROM shop_customers GROUP BY ALL
) USING (customer_id)
WHERE order_date < joined
UNION ALL
SELECT 'review_before_order', review_id, order_id, placed - review_date
FROM reviewed WHERE review_date < placed
UNION ALL
SELECT 'review_by_other_customer', review_id, order_id, NULL
FROM reviewed WHERE len(buyers) = 1 AND buyers[1] <> customer_id
