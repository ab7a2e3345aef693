SELECT 'order_amount_summary' AS view_name, count(*) AS row_count,
       sum(total_order_value)::DECIMAL(38, 4) AS control_total
FROM ($order_amount_summary)
UNION ALL SELECT 'customer_rfm', count(*), sum(monetary) FROM ($customer_rfm)
UNION ALL SELECT 'customer_spend_rank', count(*), sum(total_spend) FROM ($customer_spend_rank)
UNION ALL SELECT 'top_products', count(*), sum(total_revenue)::DECIMAL(38, 4) FROM ($top_products)
UNION ALL SELECT 'cohort_first_month', count(*), sum(active_customers)::DECIMAL(38, 4)
FROM ($cohort_first_month)
