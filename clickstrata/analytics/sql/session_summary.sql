SELECT
    user_id,
    session_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    date_diff('second', start_time, end_time) AS duration_sec,
    count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    round(sum(amount), 2) AS revenue,
    first(product_id ORDER BY event_time, product_id) FILTER (product_id IS NOT NULL)
        AS entry_product_id,
    last(product_id ORDER BY event_time, product_id) FILTER (product_id IS NOT NULL)
        AS exit_product_id
FROM {stored(silver_events)}
GROUP BY user_id, session_id
