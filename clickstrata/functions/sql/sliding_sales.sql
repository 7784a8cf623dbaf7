-- Purchases in windows of ten minutes that start every five.
SELECT
    time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(5 * back) AS window_start,
    window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS sales,
    round(sum(amount), 2) AS revenue
FROM $source, range(2) AS slides (back)
WHERE event_type = 'purchase'
GROUP BY window_start
