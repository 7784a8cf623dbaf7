-- Typed events that pass the key check, with missing brands and categories named.
SELECT
    event_time, event_type, product_id, category_id,
    coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand,
    price, user_id, user_session, raw
FROM {typed($source)}
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
    AND user_id IS NOT NULL AND user_session IS NOT NULL
