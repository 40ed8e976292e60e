"""Data sources and sinks: the landing directory, and Parquet or database tables."""
