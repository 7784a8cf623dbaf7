SELECT run_ts, nullif(job, '') AS job, nullif(label, '') AS label, nullif(step, '') AS step,
    duration_sec
FROM {timings(step_timings)}
