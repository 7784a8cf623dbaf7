WITH buyers AS (
    SELECT
        user_id,
        ((SELECT max(event_date) FROM silver_events) - max(event_date))::INT AS recency_days,
        count(DISTINCT session_id) AS frequency,
        round(sum(amount), 2) AS revenue
    FROM {stored(silver_events)}
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
