"""Output sinks: CSV and Parquet folders, partitioned tables and the warehouse catalog."""
