WITH stacked AS (
    SELECT 'product' AS dimension, product_id::VARCHAR AS value, event_type, price
        FROM silver_events
    UNION ALL SELECT 'brand', brand, event_type, price FROM silver_events
    UNION ALL SELECT 'category', category_code, event_type, price FROM silver_events
),
sold AS (
    SELECT dimension, value, round(sum(price), 2) AS revenue, count(*) AS purchases
    FROM stacked WHERE event_type = 'purchase' GROUP BY ALL
),
seen AS (
    SELECT dimension, value, count(*) AS views FROM stacked WHERE event_type = 'view' GROUP BY ALL
)
SELECT * FROM sold LEFT JOIN seen USING (dimension, value)
