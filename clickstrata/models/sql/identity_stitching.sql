WITH RECURSIVE holders AS (SELECT DISTINCT user_id, user_session FROM silver_events),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM holders AS a JOIN holders AS b USING (user_session)
),
reach (user_id, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT user_id, there FROM reach JOIN links ON reached = here
)
SELECT user_id, min(reached) AS visitor_id, count(*) AS accounts FROM reach GROUP BY user_id
