WITH cells AS (FROM raw_reviews)
SELECT [review_id].apply($to_id)[1] AS review_id,
       [order_id].apply($to_id)[1] AS order_id,
       [customer_id].apply($to_id)[1] AS customer_id,
       [rating].apply($to_rating)[1] AS rating,
       coalesce(review_text, '') AS review_text,
       [review_date].apply($to_date)[1] AS review_date
FROM ($present_text)
