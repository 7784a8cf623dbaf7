"""Reports on events, sessions, products, users, data quality and job timings."""
