"""Data sources and sinks: Parquet directories, catalog tables, uploads and hosted models."""
