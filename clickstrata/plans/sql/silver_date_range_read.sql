SELECT
    event_date, event_type, count(*) AS events,
    count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM silver_events
WHERE event_date >= (SELECT max(event_date) - 6 FROM silver_events)
GROUP BY event_date, event_type
