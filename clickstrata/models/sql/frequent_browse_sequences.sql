WITH RECURSIVE steps AS (
    SELECT user_id, session_id, category_code AS code, row_number() OVER in_order AS position
    FROM silver_events
    WHERE event_type = 'view' AND category_code <> 'unknown'
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY event_time, category_code)
    QUALIFY category_code IS DISTINCT FROM lag(category_code) OVER in_order
),
population AS (
    SELECT count(DISTINCT (user_id, session_id)) AS total, greatest(5, ceil(total / 500)) AS needed
    FROM steps
),
matches (user_id, session_id, codes, ends_at) AS (
    SELECT user_id, session_id, [code], min(position) FROM steps GROUP BY user_id, session_id, code
    UNION ALL
    SELECT user_id, session_id, list_append(codes, code), min(position)
    FROM matches JOIN steps USING (user_id, session_id), population
    WHERE position > ends_at AND len(codes) < 4
    GROUP BY user_id, session_id, codes, code, needed
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= needed
)
SELECT
    codes[1] AS category_1, codes[2] AS category_2, codes[3] AS category_3, codes[4] AS category_4,
    count(*) AS sessions, count(*) / any_value(total) AS support
FROM matches, population
WHERE len(codes) >= 2
GROUP BY codes
