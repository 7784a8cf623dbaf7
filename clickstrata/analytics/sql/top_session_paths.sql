WITH steps AS (
    SELECT user_id, session_id, event_type, row_number() OVER in_order AS position
    FROM silver_events
    WHERE event_type IN ('view', 'cart', 'purchase')
    WINDOW in_order AS (
        PARTITION BY user_id, session_id
        ORDER BY event_time, list_position(['view', 'cart', 'purchase'], event_type)
    )
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER in_order
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY position) AS path
    FROM steps
    GROUP BY user_id, session_id
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS place,
    path, count(*) AS sessions, count(*) / (SELECT count(*) FROM paths) AS session_share
FROM paths
GROUP BY path
QUALIFY place <= 100
