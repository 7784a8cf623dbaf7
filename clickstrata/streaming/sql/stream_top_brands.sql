SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY revenue DESC, brand)::INT AS place,
    brand, purchases, revenue
FROM (
    SELECT
        date_trunc('hour', event_time) AS hour_start, coalesce(brand, 'unknown') AS brand,
        count(*) AS purchases, round(sum(amount), 2) AS revenue
    FROM {timely(bus_messages)}
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
QUALIFY place <= 5
