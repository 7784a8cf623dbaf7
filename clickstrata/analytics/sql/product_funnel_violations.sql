SELECT
    product_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    carts > views AS more_carts_than_views,
    purchases > carts AS more_purchases_than_carts
FROM silver_events
GROUP BY product_id
HAVING carts > views OR purchases > carts
