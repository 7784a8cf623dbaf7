WITH sales AS (
    SELECT *, CASE WHEN isfinite(price) THEN price ELSE 0 END AS amount
    FROM {typed(raw_events)} WHERE event_time IS NOT NULL
)
SELECT * FROM {sliding_sales(sales)}
