WITH latest AS (
    SELECT job, label, step, run_ts,
        max(duration_sec) FILTER (isfinite(duration_sec)) AS duration_sec
    FROM {timings(step_timings)}
    GROUP BY job, label, step, run_ts
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY job, label)
)
SELECT
    *,
    max(duration_sec) FILTER (step = 'TOTAL') OVER (PARTITION BY job, label) AS total_sec,
    100 * duration_sec / nullif(total_sec, 0) AS share_pct
FROM latest
QUALIFY step <> 'TOTAL'
