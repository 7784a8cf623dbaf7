-- Step timings with numeric durations.
SELECT * REPLACE (
    try_cast(regexp_extract(
        duration_sec, '^ *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *$', 1
    ) AS DOUBLE) AS duration_sec
)
FROM $source
