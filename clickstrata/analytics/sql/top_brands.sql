SELECT row_number() OVER (ORDER BY revenue DESC, brand)::INT AS place, *
FROM (
    SELECT
        brand,
        round(sum(price) FILTER (event_type = 'purchase'), 2) AS revenue,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        nullif(count(*) FILTER (event_type = 'view'), 0) AS views
    FROM silver_events
    GROUP BY brand
    HAVING purchases > 0
)
QUALIFY place <= 5
