SELECT
    product_id,
    price,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    usual_price,
    round(purchases * (price - usual_price), 2) AS excess_revenue
FROM (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS usual_price
    FROM silver_events
    WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price)
)
WHERE price >= usual_price * 10 OR price * 10 <= usual_price
GROUP BY product_id, price, usual_price
