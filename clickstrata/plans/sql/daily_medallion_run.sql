WITH clean AS (SELECT DISTINCT * FROM {priced(raw_events)}),
silver AS (SELECT *, user_id || '_' || session_no AS session_id FROM {sessionized(clean)})
SELECT * FROM {funnel(silver)}
