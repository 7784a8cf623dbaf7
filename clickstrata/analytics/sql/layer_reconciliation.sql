WITH priced AS {priced(raw_events)},
stages AS (
    SELECT event_time, 1 AS stage FROM {typed(raw_events)}
    UNION ALL SELECT event_time, 2 FROM {keyed(raw_events)}
    UNION ALL SELECT event_time, 3 FROM priced
    UNION ALL SELECT event_time, 4 FROM (SELECT DISTINCT * FROM priced)
)
SELECT
    event_time::DATE AS event_date,
    count(*) FILTER (stage = 1) AS bronze_rows,
    count(*) FILTER (stage = 1) - count(*) FILTER (stage = 2) AS dropped_keys,
    count(*) FILTER (stage = 2) - count(*) FILTER (stage = 3) AS dropped_price,
    count(*) FILTER (stage = 3) - count(*) FILTER (stage = 4) AS dropped_repeats,
    count(*) FILTER (stage = 4) AS silver_rows
FROM stages
GROUP BY ALL
