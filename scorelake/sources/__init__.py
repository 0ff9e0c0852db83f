"""Data sources and sinks: Parquet, CSV, JDBC and the warehouse."""
