WITH keyed AS MATERIALIZED (
    SELECT table_name, ids, CASE
        WHEN ids[1] IS NULL THEN 'null_key'
        WHEN count(DISTINCT content) OVER same_key > 1 THEN 'conflicting_key'
        WHEN row_number() OVER same_key > 1 THEN 'copy'
    END AS flaw
    FROM ($cleaned_rows)
    WINDOW same_key AS (PARTITION BY table_name, ids[1])
),
good_customers AS (SELECT ids[1] FROM keyed WHERE table_name = 'customers' AND flaw IS NULL),
good_products AS (SELECT ids[1] FROM keyed WHERE table_name = 'products' AND flaw IS NULL),
good_orders AS (
    SELECT ids[1] FROM keyed
    WHERE table_name = 'orders' AND flaw IS NULL
      AND (ids[2] IS NULL OR ids[2] IN (FROM good_customers))
),
checked AS (
    SELECT table_name, flaw, CASE table_name
        WHEN 'orders' THEN ids[1] IN (FROM good_orders)
        WHEN 'order_items' THEN (ids[2] IS NULL OR ids[2] IN (FROM good_orders))
                            AND (ids[3] IS NULL OR ids[3] IN (FROM good_products))
        WHEN 'reviews' THEN (ids[2] IS NULL OR ids[2] IN (FROM good_orders))
                        AND (ids[3] IS NULL OR ids[3] IN (FROM good_customers))
        ELSE true
    END AS has_parents
    FROM keyed
)
SELECT table_name, coalesce(flaw, if(has_parents, 'accepted', 'no_parent')) AS outcome,
       count(*) AS row_count
FROM checked
GROUP BY ALL
