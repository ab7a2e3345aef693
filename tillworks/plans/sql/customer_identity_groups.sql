WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(email), '') AS email, nullif(lower(name), '') AS name, dob
    FROM shop_customers
    WHERE customer_id IS NOT NULL
),
links(reached, next_id) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, dob)
),
reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, next_id FROM reachable JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
