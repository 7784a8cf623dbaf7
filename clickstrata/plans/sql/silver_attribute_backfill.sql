WITH events AS (SELECT * EXCLUDE (week_start, amount) FROM {stored(silver_events)}),
sources AS (
    SELECT product_id, event_time,
        min(nullif(brand, 'unknown')) AS brand, min(nullif(category_code, 'unknown')) AS code
    FROM events GROUP BY ALL
),
fills AS (
    SELECT product_id, event_time,
        coalesce(last_value(brand IGNORE NULLS) OVER past, first_value(brand IGNORE NULLS) OVER future)
            AS new_brand,
        coalesce(last_value(code IGNORE NULLS) OVER past, first_value(code IGNORE NULLS) OVER future)
            AS new_code
    FROM sources
    WINDOW past AS (PARTITION BY product_id ORDER BY event_time),
        future AS (PARTITION BY product_id ORDER BY event_time
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    events.* REPLACE (
        coalesce(nullif(category_code, 'unknown'), new_code, 'unknown') AS category_code,
        coalesce(nullif(brand, 'unknown'), new_brand, 'unknown') AS brand
    ),
    events.brand = 'unknown' AND new_brand IS NOT NULL AS brand_filled,
    events.category_code = 'unknown' AND new_code IS NOT NULL AS category_filled
FROM events LEFT JOIN fills USING (product_id, event_time)
