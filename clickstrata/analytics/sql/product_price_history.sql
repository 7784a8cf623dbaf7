WITH seen AS (
    SELECT product_id, event_time, max(price) AS price
    FROM {stored(silver_events)}
    WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
),
runs AS (
    SELECT product_id, price, min(event_time) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time) AS island
        FROM seen
    )
    GROUP BY product_id, price, island
)
SELECT
    product_id, valid_from, lead(valid_from) OVER periods AS valid_to,
    price, lag(price) OVER periods AS previous_price, observations
FROM runs
WINDOW periods AS (PARTITION BY product_id ORDER BY valid_from)
