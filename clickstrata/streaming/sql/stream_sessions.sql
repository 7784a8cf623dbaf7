WITH known AS (SELECT * FROM {timely(bus_messages)} WHERE user_id IS NOT NULL)
SELECT
    user_id, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM {sessionized(known)}
GROUP BY user_id, session_no
