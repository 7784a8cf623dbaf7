WITH steps AS (FROM {stored(silver_events)} WHERE product_id IS NOT NULL),
sales AS (
    SELECT user_id, product_id, min(event_time) AS purchase_time
    FROM steps WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT
    sales.*,
    count(event_time) AS views_before,
    count(DISTINCT session_id) AS sessions_before,
    min(event_time) AS first_view_time,
    date_diff('second', min(event_time), purchase_time) AS seconds_to_purchase
FROM sales
LEFT JOIN steps ON steps.user_id = sales.user_id AND steps.product_id = sales.product_id
    AND event_type = 'view' AND event_time <= purchase_time
GROUP BY sales.user_id, sales.product_id, purchase_time
