"""Storage layer: Parquet tables on any file system that Spark supports."""
