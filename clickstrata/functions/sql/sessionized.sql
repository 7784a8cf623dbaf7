-- Events with the number of their session, by the textbook lag and running sum.
SELECT * EXCLUDE (opens),
    sum(opens) OVER (PARTITION BY user_id ORDER BY event_time)::BIGINT AS session_no
FROM (
    SELECT *, coalesce(
        epoch(event_time)
            - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) > 1800,
        true
    )::INT AS opens
    FROM $source
)
