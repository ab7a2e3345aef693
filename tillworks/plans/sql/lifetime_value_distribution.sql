WITH sorted AS (
    SELECT list(lifetime_value ORDER BY lifetime_value) AS amounts, count(*) AS customer_count
    FROM ($customer_lifetime_value)
    WHERE lifetime_value IS NOT NULL
),
placed AS (
    SELECT "percent", customer_count, (customer_count - 1) * "percent" AS hundredths,
           amounts[hundredths // 100 + 1] AS below, amounts[(hundredths + 99) // 100 + 1] AS above
    FROM (SELECT *, unnest(range(0, 101, 5)) AS "percent" FROM sorted WHERE customer_count > 0)
)
SELECT "percent", (100 * below + (above - below) * (hundredths % 100)) / 100 AS lifetime_value,
       customer_count
FROM placed
