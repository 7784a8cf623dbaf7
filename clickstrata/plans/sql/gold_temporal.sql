SELECT strftime(event_time, '%a') AS dow, hour(event_time)::INT AS hour, event_type,
    count(*) AS events
FROM {stored(silver_events)}
GROUP BY ALL
