WITH sales AS (FROM silver_events WHERE event_type = 'purchase' AND product_id IS NOT NULL),
looks AS (
    FROM silver_events ANTI JOIN sales USING (user_id, session_id, product_id)
    WHERE event_type = 'view' AND product_id IS NOT NULL
),
pairs AS (
    SELECT
        looks.product_id AS viewed_product_id, sales.product_id AS bought_product_id,
        count(DISTINCT (user_id, session_id)) AS sessions
    FROM looks JOIN sales USING (user_id, session_id)
    WHERE looks.event_time <= sales.event_time
    GROUP BY ALL
)
SELECT
    viewed_product_id,
    row_number() OVER (
        PARTITION BY viewed_product_id ORDER BY sessions DESC, bought_product_id
    )::INT AS place,
    bought_product_id,
    sessions
FROM pairs
QUALIFY place <= 5
