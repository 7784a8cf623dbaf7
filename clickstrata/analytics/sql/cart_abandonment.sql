WITH steps AS (FROM {stored(silver_events)} WHERE product_id IS NOT NULL),
sales AS (FROM steps WHERE event_type = 'purchase'),
carts AS (
    SELECT user_id, session_id, product_id, event_time AS cart_time, price
    FROM steps
    WHERE event_type = 'cart'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_id, product_id ORDER BY event_time DESC, price DESC
    ) = 1
)
SELECT *, (
    SELECT min(event_time) FROM sales
    WHERE user_id = carts.user_id AND product_id = carts.product_id
        AND event_time > cart_time AND event_time <= cart_time + INTERVAL 7 DAYS
) AS recovered_at
FROM carts
WHERE NOT EXISTS (
    SELECT 1 FROM sales
    WHERE user_id = carts.user_id AND session_id = carts.session_id
        AND product_id = carts.product_id AND event_time >= cart_time
)
