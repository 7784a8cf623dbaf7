WITH visits AS (
    SELECT
        user_id, session_id, epoch(min(event_time)) AS began,
        first(category_code ORDER BY event_time, category_code) AS category_code,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM {stored(silver_events)}
    GROUP BY user_id, session_id
),
touches AS (
    SELECT
        touch.category_code,
        buying.purchases,
        row_number() OVER (sale ORDER BY touch.began, touch.session_id) AS position,
        count(*) OVER sale AS size
    FROM visits AS buying JOIN visits AS touch USING (user_id)
    WHERE buying.purchases > 0 AND buying.began - touch.began BETWEEN 0 AND 604800
    WINDOW sale AS (PARTITION BY user_id, buying.session_id)
)
SELECT
    category_code,
    sum(purchases * (position = 1)::INT)::BIGINT AS first_touch,
    sum(purchases * (position = size)::INT)::BIGINT AS last_touch,
    sum(purchases / size) AS even_credit
FROM touches
GROUP BY category_code
