-- Silver events in UTC wall time, with their week and what each adds to revenue.
SELECT
    * EXCLUDE (ingestion_ts) REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
    date_trunc('week', event_date)::DATE AS week_start,
    CASE WHEN event_type = 'purchase' AND isfinite(price) THEN price ELSE 0 END AS amount
FROM $source
