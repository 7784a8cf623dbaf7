WITH clean AS (SELECT DISTINCT * FROM {priced(raw_events)})
SELECT
    * EXCLUDE (session_no),
    user_id || '_' || session_no AS session_id,
    event_time::DATE AS event_date
FROM {sessionized(clean)}
