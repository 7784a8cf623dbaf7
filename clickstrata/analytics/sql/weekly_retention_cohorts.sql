WITH activity AS (
    SELECT
        *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week,
        (week_start - cohort_week) // 7 AS week_no
    FROM {stored(silver_events)}
),
grid AS (
    SELECT
        cohort_week, count(DISTINCT user_id) AS cohort_users,
        unnest(generate_series(0, ((SELECT max(week_start) FROM activity) - cohort_week) // 7))
            AS week_no
    FROM activity
    GROUP BY cohort_week
)
SELECT
    cohort_week,
    week_no::INT AS week_no,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    round(coalesce(sum(amount), 0), 2) AS revenue,
    active_users / cohort_users AS retention
FROM grid LEFT JOIN activity USING (cohort_week, week_no)
GROUP BY cohort_week, week_no, cohort_users
