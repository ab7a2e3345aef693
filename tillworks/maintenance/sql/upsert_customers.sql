WITH winners AS (
    FROM ($load_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY name DESC, email DESC, signup_date DESC, city DESC, state DESC, country DESC,
                 dob DESC, gender DESC
    ) = 1
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN shop_customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN shop_customers USING (customer_id)
UNION ALL SELECT *, 'kept' FROM shop_customers ANTI JOIN winners USING (customer_id)
