WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM silver_events
),
daily AS (
    SELECT
        event_date, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers,
        round(coalesce(sum(amount), 0), 2) AS revenue
    FROM calendar
    LEFT JOIN (FROM {stored(silver_events)} WHERE event_type = 'purchase') USING (event_date)
    GROUP BY event_date
)
SELECT
    *,
    round(sum(revenue) OVER (ORDER BY event_date ROWS 6 PRECEDING), 2) AS revenue_7d,
    round(sum(revenue) OVER (ORDER BY event_date), 2) AS revenue_to_date,
    revenue / nullif(lag(revenue, 7) OVER (ORDER BY event_date), 0) AS weekly_ratio
FROM daily
