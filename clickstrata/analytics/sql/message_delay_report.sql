WITH messages AS {decoded(bus_messages)},
delays AS (
    SELECT
        date_trunc('hour', received_at) AS hour_start,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
        count(delay) OVER (PARTITION BY hour_start ORDER BY delay) AS at_most,
        count(delay) OVER (PARTITION BY hour_start) AS readable
    FROM {typed(messages)}
)
SELECT
    hour_start,
    count(*) AS messages,
    count(*) - count(delay) AS unreadable,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 600) AS late,
    min(delay) FILTER (100 * at_most >= 50 * readable) AS p50_delay,
    min(delay) FILTER (100 * at_most >= 99 * readable) AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY hour_start
