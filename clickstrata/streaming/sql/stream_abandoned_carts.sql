WITH known AS (
    SELECT * FROM {timely(bus_messages)} WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT DISTINCT
    user_id, product_id, event_time AS cart_time, event_time + INTERVAL 1800 SECONDS AS due_time
FROM known AS cart
WHERE event_type = 'cart' AND NOT EXISTS (
    SELECT 1 FROM known AS sale
    WHERE sale.event_type = 'purchase'
        AND sale.user_id = cart.user_id AND sale.product_id = cart.product_id
        AND epoch(sale.event_time) - epoch(cart.event_time) BETWEEN 0 AND 1800
)
