WITH sides AS (
    SELECT *, false AS is_new FROM {stored(silver_events)}
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw), true AS is_new FROM {keyed(raw_events)}
),
cells AS (
    SELECT is_new, column_name, text, NULL::DOUBLE AS price FROM (
        UNPIVOT (
            SELECT is_new, COLUMNS('event_type|product_id|category_.*|brand|user_id')::VARCHAR
            FROM sides
        ) ON COLUMNS(* EXCLUDE (is_new)) INTO NAME column_name VALUE text
    )
    UNION ALL
    SELECT is_new, 'price', NULL, price FROM sides WHERE isfinite(price)
),
counted AS (
    SELECT column_name, text, price,
        count(*) FILTER (NOT is_new) AS before, count(*) FILTER (is_new) AS now
    FROM cells GROUP BY ALL
),
gaps AS (
    SELECT *, abs(
        sum(before) OVER so_far / nullif(sum(before) OVER whole, 0)
        - sum(now) OVER so_far / nullif(sum(now) OVER whole, 0)
    ) AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name, text ORDER BY price)
)
SELECT
    column_name,
    coalesce(sum(before), 0)::BIGINT AS stored_rows, coalesce(sum(now), 0)::BIGINT AS export_rows,
    count(*) FILTER (before = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values,
    CASE WHEN column_name = 'price' THEN max(gap) ELSE sum(gap) / 2 END AS distance
FROM unnest([
    'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id'
]) AS names (column_name) LEFT JOIN gaps USING (column_name)
GROUP BY column_name
