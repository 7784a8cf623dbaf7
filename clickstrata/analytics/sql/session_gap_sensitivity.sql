WITH gaps AS (SELECT unnest([5, 15, 30, 60, 120]) AS gap_minutes),
pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause
    FROM (SELECT DISTINCT user_id, epoch(event_time)::BIGINT AS moment FROM {typed(raw_events)})
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
),
visits AS (
    SELECT gap_minutes, max(moment) - min(moment) AS duration
    FROM (
        SELECT *, sum(coalesce(pause > 60 * gap_minutes, true)::INT) OVER (
            PARTITION BY gap_minutes, user_id ORDER BY moment
        ) AS session_no
        FROM pauses, gaps
    )
    GROUP BY gap_minutes, user_id, session_no
)
SELECT
    gap_minutes, count(duration) AS sessions, count(*) FILTER (duration = 0) AS instant_sessions,
    avg(duration) AS mean_duration_sec, max(duration) AS max_duration_sec
FROM gaps LEFT JOIN visits USING (gap_minutes)
GROUP BY gap_minutes
