"""Data sources and sinks: CSV files, Parquet directories and relational databases."""
