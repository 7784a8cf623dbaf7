WITH standing AS (
    SELECT user_id, max(event_time) AS seen_until, count(DISTINCT session_id) AS sessions
    FROM {stored(silver_events)}
    GROUP BY user_id
),
newer AS (
    SELECT DISTINCT * EXCLUDE (raw)
    FROM {keyed(raw_events)}
    WHERE price IS NOT NULL AND coalesce(event_time > (SELECT max(seen_until) FROM standing), true)
),
numbered AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_id) AS resumes_at FROM {sessionized(newer)}
)
SELECT
    numbered.* EXCLUDE (session_no, resumes_at),
    user_id || '_' || (
        session_no + coalesce(sessions - (epoch(resumes_at) - epoch(seen_until) <= 1800)::INT, 0)
    ) AS session_id,
    event_time::DATE AS event_date
FROM numbered LEFT JOIN standing USING (user_id)
