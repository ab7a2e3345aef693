WITH monthly AS (
    SELECT month, [product_id] AS product, sum(quantity) AS units, sum(takings) AS revenue
    FROM ($sold_lines)
    WHERE month IS NOT NULL AND takings IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, product,
           units AS old_units, revenue AS old_revenue
    FROM monthly
),
parts AS (
    SELECT month, coalesce(revenue, 0) - coalesce(old_revenue, 0) AS change,
           coalesce(units > 0, false) AS sells, coalesce(old_units > 0, false) AS sold,
           (units - old_units) * (old_revenue * 10000)::HUGEINT AS scaled,
           if(sells AND sold, sign(scaled) * ((2 * abs(scaled) + old_units) // (2 * old_units)), 0)
               ::DECIMAL(30, 0) * 0.0001 AS volume
    FROM monthly FULL JOIN earlier USING (month, product)
)
SELECT month, sum(change) AS revenue_change, sum(volume) AS volume_effect,
       sum(if(sells AND sold, change - volume, 0)) AS price_effect,
       sum(if(sells AND NOT sold, change, 0)) AS started_effect,
       sum(if(sold AND NOT sells, change, 0)) AS stopped_effect,
       sum(if(sells OR sold, 0, change)) AS other_effect
FROM parts SEMI JOIN monthly USING (month)
GROUP BY month
