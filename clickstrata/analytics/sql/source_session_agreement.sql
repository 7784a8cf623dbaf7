WITH pairs AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, user_session) AS sessions_of_token,
        count(*) OVER (PARTITION BY user_id, session_id) AS tokens_of_session
    FROM (SELECT DISTINCT user_id, user_session, session_id FROM silver_events)
)
SELECT
    user_id,
    count(DISTINCT user_session) AS source_sessions,
    count(DISTINCT session_id) AS computed_sessions,
    count(DISTINCT user_session) FILTER (sessions_of_token > 1) AS split_sources,
    count(DISTINCT session_id) FILTER (tokens_of_session > 1) AS merged_sessions,
    count(*) FILTER (sessions_of_token = 1 AND tokens_of_session = 1) AS identical
FROM pairs
GROUP BY user_id
