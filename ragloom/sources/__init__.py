"""Reading and writing tables: Parquet scans and sinks, CSV conversion, snapshots."""
