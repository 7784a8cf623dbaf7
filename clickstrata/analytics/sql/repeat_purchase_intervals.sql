WITH waits AS (
    SELECT *, event_date - lag(event_date) OVER (
        PARTITION BY category_code, user_id ORDER BY event_date
    ) AS wait
    FROM (
        SELECT DISTINCT category_code, user_id, event_date
        FROM silver_events WHERE event_type = 'purchase'
    )
)
SELECT
    category_code,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (wait IS NOT NULL) AS repeat_buyers,
    count(wait) AS intervals,
    avg(wait) AS mean_days,
    median(wait) AS median_days
FROM waits
GROUP BY category_code
