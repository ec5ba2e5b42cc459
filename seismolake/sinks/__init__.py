"""Lake tables: partitioned Parquet folders with a small declared-schema record beside the data."""
