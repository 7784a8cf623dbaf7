WITH messages AS {decoded(bus_messages)}
SELECT * EXCLUDE (raw), event_time::DATE AS event_date, min(raw.received_at) AS first_received_at
FROM {keyed(messages)}
GROUP BY ALL
