SELECT * EXCLUDE (order_month, month_number)
FROM ($cohort_retention_grid)
WHERE order_month = cohort_month
ORDER BY ALL
