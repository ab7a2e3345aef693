WITH starts AS (
    SELECT order_id, payment_method, changed_at AS started_at,
           unnest(['Shipped', 'Delivered', 'Cancelled', 'Returned']) AS stage
    FROM (
        SELECT DISTINCT ON (order_id) * FROM order_changes
        WHERE change_type = 'insert' ORDER BY changed_at, change_id
    )
),
waits AS (
    SELECT payment_method, stage, (
        SELECT (epoch_us(min(changed_at)) - epoch_us(started_at)) / 3600e6
        FROM order_changes AS later
        WHERE later.order_id = starts.order_id AND order_status = stage
          AND change_type <> 'delete' AND changed_at >= started_at
    ) AS hours
    FROM starts
)
SELECT payment_method, stage, count(*) AS order_count, count(hours) AS reached_count,
       avg(hours) AS avg_hours, median(hours) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM waits
GROUP BY ALL
