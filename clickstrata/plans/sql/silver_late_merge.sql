WITH kept AS (SELECT * EXCLUDE (week_start, amount) FROM {stored(silver_events)}),
added AS (
    SELECT * EXCLUDE (raw) FROM {keyed(late_events)} WHERE price IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (session_id, event_date) FROM kept
),
merged AS (
    SELECT *, false AS inserted FROM kept
    UNION ALL
    SELECT *, NULL, event_time::DATE, true FROM added
)
SELECT * EXCLUDE (session_no) REPLACE (
    CASE WHEN user_id IN (SELECT user_id FROM added) THEN user_id || '_' || session_no
        ELSE session_id END AS session_id
)
FROM {sessionized(merged)}
