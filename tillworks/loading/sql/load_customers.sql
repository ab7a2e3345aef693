WITH cells AS (FROM raw_customers)
SELECT [customer_id].apply($to_id)[1] AS customer_id,
       coalesce(name, regexp_extract(lower(email), '^[^@]*')) AS name,
       lower(email) AS email,
       [signup_date].apply($to_date)[1] AS signup_date,
       city, state, country,
       [dob].apply($to_date)[1] AS dob,
       nullif(gender, 'Unknown') AS gender
FROM ($present_text)
