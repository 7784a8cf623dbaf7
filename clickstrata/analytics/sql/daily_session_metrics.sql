WITH visits AS (
    SELECT
        user_id, min(event_time)::DATE AS start_date, count(*) AS size,
        date_diff('second', min(event_time), max(event_time)) AS duration,
        bool_or(event_type = 'purchase') AS converted
    FROM {stored(silver_events)}
    GROUP BY user_id, session_id
)
SELECT
    start_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
    avg((size = 1)::INT) AS bounce_rate, avg(converted::INT) AS conversion_rate,
    avg(size) AS mean_events, avg(duration) AS mean_duration_sec,
    median(duration) AS median_duration_sec
FROM visits
GROUP BY start_date
