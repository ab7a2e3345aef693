SELECT order_id, review_id, shop_orders.customer_id, order_status, order_date, review_date,
       review_date - order_date AS days_to_review, rating
FROM shop_orders JOIN shop_reviews USING (order_id)
WHERE days_to_review BETWEEN 0 AND 30
