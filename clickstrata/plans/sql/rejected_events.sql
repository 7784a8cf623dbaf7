SELECT raw.*, concat_ws(
    ',',
    CASE WHEN typed.event_time IS NULL THEN 'event_time' END,
    CASE WHEN typed.event_type IS NULL THEN 'event_type' END,
    CASE WHEN typed.user_id IS NULL THEN 'user_id' END,
    CASE WHEN typed.user_session IS NULL THEN 'user_session' END
) AS failed_keys
FROM {typed(raw_events)} AS typed
WHERE failed_keys <> ''
