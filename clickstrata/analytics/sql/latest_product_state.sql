SELECT
    product_id, event_time AS last_seen, price, brand, category_code,
    count(*) OVER (PARTITION BY product_id) AS events
FROM {stored(silver_events)}
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY event_time DESC, price DESC, brand, category_code
) = 1
