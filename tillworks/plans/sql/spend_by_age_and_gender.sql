WITH aged AS (
    SELECT *, (strftime(order_date, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) // 10000 AS age
    FROM shop_orders JOIN shop_customers USING (customer_id)
)
SELECT if(dob <= order_date AND age < 110, age // 10 * 10, NULL)::BIGINT AS age_band, gender,
       count(*) AS order_rows, count(DISTINCT customer_id) AS buyer_count,
       sum(order_amount) AS total_amount
FROM aged
GROUP BY ALL
