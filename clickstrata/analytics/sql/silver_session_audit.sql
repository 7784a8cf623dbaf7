WITH silver AS {stored(silver_events)}
SELECT
    event_date,
    count(*) AS events,
    count(*) FILTER (wrong) AS misfiled_events,
    count(DISTINCT user_id) FILTER (wrong) AS affected_users
FROM (SELECT *, session_id <> user_id || '_' || session_no AS wrong FROM {sessionized(silver)})
GROUP BY event_date
