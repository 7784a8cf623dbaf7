WITH counted AS (
    SELECT product_id, next_product_id, count(*) AS moves
    FROM (
        SELECT product_id, lead(product_id) OVER (
            PARTITION BY user_id, session_id ORDER BY event_time, product_id
        ) AS next_product_id
        FROM silver_events
        WHERE event_type = 'view' AND product_id IS NOT NULL
    )
    WHERE product_id <> next_product_id
    GROUP BY ALL
)
SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id)::INT AS place,
    next_product_id,
    moves,
    moves / sum(moves) OVER (PARTITION BY product_id) AS move_share
FROM counted
QUALIFY place <= 10
