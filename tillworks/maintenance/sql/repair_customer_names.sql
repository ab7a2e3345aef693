SELECT * REPLACE (coalesce(name, regexp_extract(email, '^[^@]*')) AS name),
       name IS NULL AND email IS NOT NULL AS repaired
FROM shop_customers
