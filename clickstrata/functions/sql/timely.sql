-- Typed bus events that were received 0 to 600 seconds after their time.
WITH messages AS {decoded($source)}
SELECT *, CASE WHEN event_type = 'purchase' AND isfinite(price) THEN price ELSE 0 END AS amount
FROM {typed(messages)}
WHERE received_at BETWEEN event_time AND event_time + INTERVAL 600 SECONDS
