WITH messages AS {decoded(bus_messages)}
SELECT
    product_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(*) FILTER (event_type = 'purchase' AND live) AS live_purchases,
    round(coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price)), 0), 2)
        AS revenue
FROM (
    SELECT product_id, event_type, price, false AS live FROM silver_events
    UNION ALL
    SELECT product_id, event_type, price, true FROM {typed(messages)}
)
WHERE product_id IS NOT NULL AND event_type IN ('view', 'purchase')
GROUP BY product_id
