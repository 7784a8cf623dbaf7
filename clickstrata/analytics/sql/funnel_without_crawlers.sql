WITH people AS {human(silver_events)}
SELECT * FROM {funnel(people)}
