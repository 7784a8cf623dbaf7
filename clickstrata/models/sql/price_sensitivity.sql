WITH observed AS (
    SELECT
        category_code, product_id, ln(price) AS x, count(*) FILTER (event_type = 'view') AS weight,
        count(*) FILTER (event_type = 'cart') / weight AS y
    FROM silver_events
    WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY category_code, product_id, price
    HAVING weight > 0
),
centred AS (
    SELECT
        *,
        x - sum(weight * x) OVER product / sum(weight) OVER product AS dx,
        y - sum(weight * y) OVER product / sum(weight) OVER product AS dy
    FROM observed
    WINDOW product AS (PARTITION BY category_code, product_id)
    QUALIFY count(*) OVER product >= 2
)
SELECT
    category_code, count(DISTINCT product_id) AS products, count(*) AS observations,
    sum(weight)::BIGINT AS views, round(sum(weight * dx * dy) / sum(weight * dx * dx), 9) AS slope
FROM centred
GROUP BY category_code
