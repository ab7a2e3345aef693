-- The rehearsal: what each of its six drops comes to, and at which of them each object goes.
WITH steps(step_no, outcome) AS (
    VALUES (1::BIGINT, 'dropped'), (2, 'absent'), (3, 'dropped'), (4, 'refused'), (5, 'dropped'),
           (6, 'dropped')
),
ends(object_name, gone_at) AS (
    VALUES ('reviews', 1), ('order_amount_summary', 3), ('products', 5), ('top_products', 5),
           ('customers', 6), ('customer_rfm', 6), ('cohort_first_month', 6)
),
objects AS (
    SELECT names.table_name AS object_name, count(content) AS size
    FROM ($table_names) AS names
    LEFT JOIN ($loaded_rows) AS loaded ON loaded.table_name = 'shop_' || names.table_name
    GROUP BY ALL
    UNION ALL SELECT view_name, row_count FROM ($publish_dashboard_views)
)
SELECT step_no, object_name, outcome, coalesce(step_no < gone_at, true) AS present,
       if(present, size, NULL) AS row_count
FROM steps, objects LEFT JOIN ends USING (object_name)
