WITH shop_customers AS ($load_customers), shop_orders AS ($load_orders)
SELECT * REPLACE (recency + (DATE '2025-06-30' - DATE '2024-12-31') AS recency)
FROM ($customer_rfm)
