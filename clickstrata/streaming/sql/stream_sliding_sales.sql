WITH sales AS {timely(bus_messages)}
SELECT * FROM {sliding_sales(sales)}
