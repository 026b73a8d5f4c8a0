"""Data sources and sinks: Parquet datasets, CSV files, landing folders and the lake."""
