SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users,
    round(10000 * carts / nullif(views, 0)) / 100 AS cart_rate_pct,
    round(10000 * purchases / nullif(views, 0)) / 100 AS purchase_rate_pct
FROM {timely(bus_messages)}
WHERE user_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
GROUP BY hour_start
