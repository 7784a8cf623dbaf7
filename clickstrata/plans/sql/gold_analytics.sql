SELECT
    'gold_funnel' AS table_name,
    'event_type,events,users,sessions,conversion_rate_pct' AS column_names,
    count(DISTINCT event_type) AS row_count,
    count(*) AS counted
FROM silver_events
UNION ALL
SELECT
    'gold_top_products',
    'dimension,value,revenue,purchases,views',
    count(DISTINCT [product_id]) + count(DISTINCT brand) + count(DISTINCT category_code),
    3 * count(*)
FROM silver_events
WHERE event_type = 'purchase'
UNION ALL
SELECT
    'gold_temporal',
    'dow,hour,event_type,events',
    count(DISTINCT (isodow(event_time), hour(event_time), event_type)),
    count(*)
FROM {stored(silver_events)}
