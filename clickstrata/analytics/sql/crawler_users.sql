SELECT
    user_id,
    count(*) AS events,
    count(*) / (SELECT count(*) FROM silver_events) AS event_share,
    count(DISTINCT product_id) AS products,
    max(that_day) AS busiest_day_events,
    max(next_hour) AS busiest_hour_events
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, event_date) AS that_day,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch(event_time)
                RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
        ) AS next_hour
    FROM {stored(silver_events)}
)
GROUP BY user_id
HAVING max(that_day) >= 50 AND NOT bool_or(event_type = 'purchase')
