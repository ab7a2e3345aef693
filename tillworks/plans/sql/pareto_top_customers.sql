SELECT *, rank() OVER (ORDER BY total_spend DESC) AS rank,
       total_spend / nullif(sum(total_spend) OVER (), 0) AS revenue_share,
       sum(total_spend) OVER (ORDER BY total_spend DESC) / nullif(sum(total_spend) OVER (), 0)
           AS cumulative_share
FROM (SELECT customer_id, sum(order_amount) AS total_spend FROM shop_orders GROUP BY ALL)
WHERE total_spend IS NOT NULL
QUALIFY rank <= ceil(count(*) OVER () / 10)
