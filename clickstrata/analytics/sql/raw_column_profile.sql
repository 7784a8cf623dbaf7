WITH cells AS (
    SELECT unnest([
        {'column_name': 'event_time', 'value': raw.event_time, 'lost': event_time IS NULL},
        {'column_name': 'event_type', 'value': raw.event_type, 'lost': false},
        {'column_name': 'product_id', 'value': raw.product_id, 'lost': product_id IS NULL},
        {'column_name': 'category_id', 'value': raw.category_id, 'lost': category_id IS NULL},
        {'column_name': 'category_code', 'value': raw.category_code, 'lost': false},
        {'column_name': 'brand', 'value': raw.brand, 'lost': false},
        {'column_name': 'price', 'value': raw.price, 'lost': price IS NULL},
        {'column_name': 'user_id', 'value': raw.user_id, 'lost': user_id IS NULL},
        {'column_name': 'user_session', 'value': raw.user_session, 'lost': false}
    ], recursive := true)
    FROM {typed(raw_events)}
),
tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value <> ''
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
    column_name,
    count(lost) AS row_count,
    count(lost) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value <> '' AND lost) AS unreadable,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(nullif(value, '')))::INT AS max_length,
    any_value(top_value) AS top_value,
    any_value(top_count) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_events))
LEFT JOIN cells USING (column_name)
LEFT JOIN tops USING (column_name)
GROUP BY column_name
