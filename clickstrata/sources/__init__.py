"""I/O for CSV exports, partitioned tables, the catalog and scratch space."""
