SELECT
    category_code,
    row_number() OVER (PARTITION BY category_code ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, purchases, revenue
FROM (
    SELECT category_code, product_id, count(*) AS purchases, round(sum(amount), 2) AS revenue
    FROM {stored(silver_events)}
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
