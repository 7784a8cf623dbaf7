WITH placed AS (
    SELECT user_id, event_time FROM {typed(raw_events)}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    user_id, session_no, user_id || '_' || session_no AS session_id,
    min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events
FROM {sessionized(placed)}
GROUP BY user_id, session_no
