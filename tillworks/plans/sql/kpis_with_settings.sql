WITH settings(setting, more_than, churn_cutoff, method, tiles) AS (
    VALUES ('default', 3, DATE '2025-03-30', 'COD', 5), ('custom', 5, DATE '2025-04-30', 'UPI', 10)
),
customers AS ($load_customers),
orders AS ($load_orders),
delivered_orders AS (WITH cells AS (FROM raw_orders) FROM ($present_text)),
buyers AS (
    SELECT customer_id, max(order_date) AS latest, count(*) AS frequency,
           count(DISTINCT order_id) AS distinct_orders, sum(order_amount) AS monetary
    FROM orders GROUP BY customer_id
),
known AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, name NULLS LAST) AS tie
    FROM customers JOIN buyers USING (customer_id)
),
best AS (
    SELECT setting AS best_under, monetary FROM known, settings
    QUALIFY tiles = least(
        ntile(tiles) OVER (PARTITION BY setting ORDER BY latest NULLS FIRST, tie),
        ntile(tiles) OVER (PARTITION BY setting ORDER BY frequency, tie),
        ntile(tiles) OVER (PARTITION BY setting ORDER BY monetary NULLS LAST, tie))
)
SELECT setting,
       (SELECT count(*) FROM customers WHERE country IS NULL) - (
           SELECT count(*) FROM raw_customers
           WHERE setting = 'custom'
             AND regexp_replace(country, $surrounding_white_space, '', 'g') = 'NA'
       ) AS missing_countries,
       (SELECT avg(if(distinct_orders > more_than, 100, 0)) FROM buyers)
           ::DECIMAL(38, 9)::DECIMAL(18, 2) AS pct_repeat_buyers,
       (SELECT count(*) FROM buyers WHERE latest < churn_cutoff) AS churned_customers,
       if(setting = 'default',
          (SELECT avg(if(payment_method = method, 1, 0)) FROM orders),
          (SELECT avg(if(payment_method = method, 1, 0)) FROM delivered_orders))
           AS payment_probability,
       (SELECT count(*) FROM best WHERE best_under = setting) AS best_customers,
       (SELECT coalesce(sum(monetary), 0) FROM best WHERE best_under = setting) AS best_monetary
FROM settings
