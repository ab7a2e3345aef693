-- The panels without any filter.
SELECT 'segments' AS panel, format('R{} F{} M{}', r_score, f_score, m_score) AS item,
       NULL::DATE AS month, unnest(['customer_count', 'total_monetary']) AS metric,
       unnest([customer_count::DECIMAL(38, 4), total_monetary]) AS value
FROM ($rfm_segment_summary)
UNION ALL
SELECT 'sales_trend', NULL, month, unnest(['total_revenue', 'change_pct']),
       unnest([total_revenue, change_pct]::DECIMAL(38, 4)[])
FROM ($revenue_month_over_month)
UNION ALL
SELECT 'top_products', concat_ws(' | ', product_id, product_name, category), NULL,
       unnest(['total_revenue', 'total_quantity', 'unique_customers']),
       unnest([total_revenue, total_quantity, unique_customers]::DECIMAL(38, 4)[])
FROM ($top_products)
UNION ALL
SELECT 'retention', strftime(cohort_month, '%Y-%m'), order_month,
       unnest(['active_customers', 'retention_rate']),
       unnest([active_customers::DECIMAL(38, 4), retention_rate])
FROM ($cohort_retention_grid)
WHERE month_number >= 1
