WITH latest AS (
    SELECT * FROM {timings(step_timings)}
    QUALIFY row_number() OVER (
        PARTITION BY job, label, step ORDER BY run_ts DESC, duration_sec DESC NULLS LAST
    ) = 1
)
SELECT
    job,
    step,
    max(duration_sec) FILTER (label = 'baseline') AS baseline,
    max(duration_sec) FILTER (label = 'optimized') AS optimized,
    round(100 * (baseline - optimized) / nullif(baseline, 0), 1) AS gain_pct,
    row_number() OVER (PARTITION BY job ORDER BY step = 'TOTAL', step)::INT AS step_order
FROM latest
GROUP BY job, step
