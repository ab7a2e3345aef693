SELECT make_timestamp(floor(epoch_us(changed_at) / 3600e6)::BIGINT * 3600000000) AS hour_start,
       count(*) FILTER (NOT late) AS order_count,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(order_amount) FILTER (NOT late), 0) AS total_amount
FROM (
    SELECT DISTINCT *, epoch_us(logged_at) - epoch_us(changed_at) > 24 * 3600e6 AS late
    FROM order_changes
    WHERE change_type = 'insert'
)
GROUP BY ALL
