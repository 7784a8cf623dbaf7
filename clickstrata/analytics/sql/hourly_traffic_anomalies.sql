WITH visits AS (
    SELECT date_trunc('hour', event_time) AS hour_start, user_id FROM {stored(silver_events)}
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM visits
),
counted AS (
    SELECT hour_start, count(DISTINCT user_id) AS users,
        (hour(hour_start), isodow(hour_start) > 5) AS kind
    FROM hours LEFT JOIN visits USING (hour_start)
    GROUP BY hour_start
),
centred AS (SELECT *, median(users) OVER (PARTITION BY kind) AS usual FROM counted),
spread AS (SELECT *, median(abs(users - usual)) OVER (PARTITION BY kind) AS spread FROM centred)
SELECT
    * EXCLUDE (kind),
    (users - usual) / greatest(1.4826 * spread, 1) AS score,
    abs(score) > 3 AS anomalous
FROM spread
