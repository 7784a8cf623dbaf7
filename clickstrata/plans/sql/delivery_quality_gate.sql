WITH checked AS (
    SELECT
        delivered_on,
        event_type,
        event_time IS NULL OR event_type IS NULL OR user_id IS NULL
            OR user_session IS NULL AS no_key,
        coalesce(price <= 0, false) AS bad_price,
        coalesce(event_type NOT IN ('view', 'cart', 'purchase'), true) AS bad_type
    FROM {typed(late_events)}
)
SELECT
    delivered_on,
    count(*) AS row_count,
    count(*) FILTER (no_key) AS null_keys,
    count(*) FILTER (bad_price) AS bad_prices,
    count(*) FILTER (bad_type) AS bad_types,
    count(*) FILTER (NOT (no_key OR bad_price OR bad_type)) AS sound_rows,
    count(*) FILTER (event_type = 'cart') BETWEEN count(*) FILTER (event_type = 'purchase')
        AND count(*) FILTER (event_type = 'view') AS funnel_ok,
    funnel_ok AND sound_rows = row_count AS passed
FROM checked
GROUP BY delivered_on
