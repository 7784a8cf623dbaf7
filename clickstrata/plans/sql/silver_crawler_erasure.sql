SELECT
    event_date, count(*) AS events,
    count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM {human(silver_events)}
GROUP BY event_date
