WITH history AS (
    SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, sum(order_amount) AS spend
    FROM shop_orders GROUP BY ALL
),
favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM ($sold_lines) JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, category
    ) = 1
),
opinions AS (
    SELECT customer_id, count(*) AS reviews, avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM shop_reviews GROUP BY ALL
)
SELECT customer_id, signup_date, coalesce(orders, 0) AS order_rows,
       first_order_date, last_order_date,
       coalesce(spend, 0) AS total_spend, favourite_category, coalesce(reviews, 0) AS review_count,
       avg_rating, coalesce(last_order_date < DATE '2024-09-30', false) AS churned
FROM (SELECT customer_id, min(signup_date) AS signup_date FROM shop_customers GROUP BY ALL)
LEFT JOIN history USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN opinions USING (customer_id)
WHERE customer_id IS NOT NULL
