SELECT
    event_date,
    category_code,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    round(10000 * carts / nullif(views, 0)) / 100 AS cart_rate_pct,
    round(10000 * purchases / nullif(views, 0)) / 100 AS purchase_rate_pct
FROM silver_events
GROUP BY CUBE (event_date, category_code)
HAVING count(*) > 0
