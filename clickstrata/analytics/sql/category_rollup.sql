SELECT
    array_to_string(levels[1:depth], '.') AS category_path,
    depth::INT AS depth,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users,
    round(sum(amount), 2) AS revenue
FROM (
    SELECT *, string_split(category_code, '.') AS levels, generate_subscripts(levels, 1) AS depth
    FROM {stored(silver_events)}
)
GROUP BY ALL
