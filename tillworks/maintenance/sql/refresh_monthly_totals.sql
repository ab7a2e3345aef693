SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) FILTER (NOT merged) AS previous_count,
       coalesce(sum(order_amount) FILTER (NOT merged), 0) AS previous_amount,
       count(*) FILTER (merged) AS order_count,
       coalesce(sum(order_amount) FILTER (merged), 0) AS total_amount,
       order_count <> previous_count OR total_amount <> previous_amount AS changed
FROM (
    SELECT *, false AS merged FROM shop_orders UNION ALL SELECT *, true FROM ($merge_order_changes)
)
GROUP BY month
