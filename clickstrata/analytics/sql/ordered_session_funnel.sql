WITH steps AS (
    SELECT (user_id, session_id) AS visit, product_id, event_type, event_time
    FROM silver_events WHERE product_id IS NOT NULL
),
looks AS (SELECT * FROM steps WHERE event_type = 'view'),
carts AS (
    SELECT * FROM steps AS cart
    WHERE event_type = 'cart' AND EXISTS (
        SELECT 1 FROM looks
        WHERE visit = cart.visit AND product_id = cart.product_id AND event_time <= cart.event_time
    )
),
sales AS (
    SELECT * FROM steps AS sale
    WHERE event_type = 'purchase' AND EXISTS (
        SELECT 1 FROM carts
        WHERE visit = sale.visit AND product_id = sale.product_id AND event_time <= sale.event_time
    )
)
SELECT
    product_id,
    count(DISTINCT visit) FILTER (event_type = 'view') AS viewed,
    count(DISTINCT visit) FILTER (event_type = 'cart') AS carted,
    count(DISTINCT visit) FILTER (event_type = 'purchase') AS bought,
    bought / viewed AS conversion_rate
FROM (FROM looks UNION ALL FROM carts UNION ALL FROM sales)
GROUP BY product_id
