SELECT row_number() OVER (ORDER BY events DESC, hour)::INT AS place, *
FROM (
    SELECT hour(event_time)::INT AS hour, count(*) AS events
    FROM {stored(silver_events)}
    GROUP BY ALL
)
QUALIFY place <= 5
