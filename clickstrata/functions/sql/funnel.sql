-- Activity per event type, with the rate against views.
SELECT
    event_type,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    CASE WHEN event_type IN ('view', 'cart', 'purchase') THEN round(
        10000 * count(*) / nullif((SELECT count(*) FROM $source WHERE event_type = 'view'), 0)
    ) / 100 END AS conversion_rate_pct
FROM $source
GROUP BY event_type
