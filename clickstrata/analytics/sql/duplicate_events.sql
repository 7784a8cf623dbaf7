SELECT * EXCLUDE (raw), count(*) AS copies, count(DISTINCT raw) AS spellings
FROM {keyed(raw_events)}
GROUP BY ALL
HAVING copies > 1
