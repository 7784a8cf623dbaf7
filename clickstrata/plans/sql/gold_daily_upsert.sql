WITH kept AS (
    SELECT * EXCLUDE (session_id, event_date, week_start, amount) FROM {stored(silver_events)}
),
added AS (
    SELECT * EXCLUDE (raw) FROM {keyed(late_events)} WHERE price IS NOT NULL
    EXCEPT
    SELECT * FROM kept
)
SELECT
    event_time::DATE AS event_date,
    brand,
    count(*) AS purchases,
    count(*) FILTER (late) AS late_purchases,
    round(coalesce(sum(price) FILTER (isfinite(price)), 0), 2) AS revenue
FROM (SELECT *, false AS late FROM kept UNION ALL SELECT *, true FROM added)
WHERE event_type = 'purchase'
GROUP BY ALL
