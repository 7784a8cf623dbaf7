-- Bus messages with their nine text fields, which are null unless the payload is a JSON object.
SELECT
    msg_offset,
    make_timestamp(epoch_us(received_at)) AS received_at,
    body IS NOT NULL AS accepted,
    nullif(body ->> 'event_time', '') AS event_time,
    nullif(body ->> 'event_type', '') AS event_type,
    nullif(body ->> 'product_id', '') AS product_id,
    nullif(body ->> 'category_id', '') AS category_id,
    nullif(body ->> 'category_code', '') AS category_code,
    nullif(body ->> 'brand', '') AS brand,
    nullif(body ->> 'price', '') AS price,
    nullif(body ->> 'user_id', '') AS user_id,
    nullif(body ->> 'user_session', '') AS user_session
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
        THEN payload END AS body
    FROM $source
)
