WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM silver_events
),
visits AS (
    SELECT DISTINCT user_id, event_date AS seen,
        min(event_date) OVER (PARTITION BY user_id) AS since
    FROM silver_events
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (since = event_date) AS new_users,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON seen BETWEEN event_date - 29 AND event_date
GROUP BY event_date
