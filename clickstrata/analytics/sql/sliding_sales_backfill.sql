WITH history AS {stored(silver_events)}
SELECT * FROM {sliding_sales(history)}
