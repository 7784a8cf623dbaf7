SELECT * EXCLUDE (raw), (
    (coalesce(raw.event_time, '') <> '' AND event_time IS NULL)::INT
    + (coalesce(raw.product_id, '') <> '' AND product_id IS NULL)::INT
    + (coalesce(raw.category_id, '') <> '' AND category_id IS NULL)::INT
    + (coalesce(raw.price, '') <> '' AND price IS NULL)::INT
    + (coalesce(raw.user_id, '') <> '' AND user_id IS NULL)::INT
) AS unreadable
FROM {typed(raw_events)}
