"""Data sources and sinks: Parquet directories, topics, keyed tables and databases."""
