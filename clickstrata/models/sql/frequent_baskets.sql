WITH RECURSIVE items AS (
    SELECT DISTINCT user_id, session_id, product_id
    FROM silver_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
population AS (
    SELECT count(DISTINCT (user_id, session_id)) AS total, greatest(3, ceil(total / 2000)) AS needed
    FROM items
),
contained (user_id, session_id, members) AS (
    SELECT user_id, session_id, [product_id]
    FROM items, population
    QUALIFY count(*) OVER (PARTITION BY product_id) >= needed
    UNION ALL
    SELECT user_id, session_id, list_append(members, product_id)
    FROM contained JOIN items USING (user_id, session_id), population
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= needed
)
SELECT
    array_to_string(members, ',') AS products, len(members)::INT AS set_size,
    count(*) AS baskets, count(*) / any_value(total) AS support
FROM contained, population
GROUP BY members
