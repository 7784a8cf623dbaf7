WITH weekly AS (
    SELECT week_start, product_id, count(DISTINCT user_id) AS viewers
    FROM {stored(silver_events)}
    WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT
        weekly.*, coalesce(earlier.viewers, 0) AS previous_viewers,
        weekly.viewers - previous_viewers AS gain
    FROM weekly
    LEFT JOIN weekly AS earlier
        ON earlier.product_id = weekly.product_id AND earlier.week_start = weekly.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product_id)::INT AS place,
    product_id, viewers, previous_viewers, gain
FROM gains
WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY place <= 20
