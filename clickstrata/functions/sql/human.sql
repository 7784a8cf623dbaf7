-- The events of accounts that buy, or that stay under 50 events a day.
SELECT * FROM $source WHERE user_id IN (
    SELECT user_id FROM (
        SELECT user_id, count(*) AS events, bool_or(event_type = 'purchase') AS buys
        FROM $source GROUP BY user_id, event_date
    )
    GROUP BY user_id HAVING bool_or(buys) OR max(events) < 50
)
