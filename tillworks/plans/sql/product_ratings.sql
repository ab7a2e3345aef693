SELECT product_id, count(*) AS review_count,
       count(*) FILTER (isfinite(rating)) AS rated_count,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       count(*) FILTER (review_text <> '') AS text_count
FROM shop_reviews JOIN ($basket_contents) USING (order_id)
GROUP BY ALL
