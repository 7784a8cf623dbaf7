SELECT check_name, violations, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT
            count(*) - count(event_time) AS not_null_event_time,
            count(*) - count(event_type) AS not_null_event_type,
            count(*) - count(user_id) AS not_null_user_id,
            count(*) - count(session_id) AS not_null_session_id,
            count(*) FILTER (price <= 0) AS price_positive,
            count(*) - count(*) FILTER (event_type IN ('view', 'cart', 'purchase'))
                AS event_type_allowed,
            (count(*) FILTER (event_type = 'cart')
                NOT BETWEEN count(*) FILTER (event_type = 'purchase')
                AND count(*) FILTER (event_type = 'view'))::BIGINT AS funnel_monotone
        FROM silver_events
    ) ON COLUMNS(*) INTO NAME check_name VALUE violations
)
