WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (
        SELECT DISTINCT (user_id, session_id) AS basket, product_id
        FROM silver_events
        WHERE event_type = 'purchase' AND product_id IS NOT NULL
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) / a.holding AS confidence_ab,
    count(*) / b.holding AS confidence_ba,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.holding * b.holding) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 2
