WITH spans AS (
    SELECT date_trunc('minute', min(event_time)) AS opened,
        date_trunc('minute', max(event_time)) AS closed
    FROM {stored(silver_events)}
    GROUP BY user_id, session_id
)
SELECT
    minute_start,
    count(*) AS open_sessions,
    count(*) FILTER (minute_start = opened) AS started,
    count(*) FILTER (minute_start = closed) AS ended
FROM (
    SELECT *, unnest(generate_series(opened, closed, INTERVAL 1 MINUTE)) AS minute_start FROM spans
)
GROUP BY minute_start
