SELECT * FROM {funnel(silver_events)}
