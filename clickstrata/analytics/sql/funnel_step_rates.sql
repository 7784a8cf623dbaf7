SELECT
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    round(10000 * carts / nullif(views, 0)) / 100 AS view_to_cart_pct,
    round(10000 * purchases / nullif(views, 0)) / 100 AS view_to_purchase_pct,
    round(10000 * purchases / nullif(carts, 0)) / 100 AS cart_to_purchase_pct
FROM silver_events
