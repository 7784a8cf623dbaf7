WITH measured AS (
    SELECT
        job, label, step, max(duration_sec) AS taken,
        run_ts = max(run_ts) OVER (PARTITION BY job, label, step) AS is_latest
    FROM {timings(step_timings)}
    WHERE isfinite(duration_sec)
    GROUP BY job, label, step, run_ts
)
SELECT
    job,
    label,
    step,
    max(taken) FILTER (is_latest) AS latest_sec,
    count(*) - 1 AS earlier_runs,
    median(taken) FILTER (NOT is_latest) AS usual_sec,
    latest_sec / nullif(usual_sec, 0) AS slowdown
FROM measured
GROUP BY job, label, step
HAVING count(*) > 1
