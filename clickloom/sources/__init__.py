"""Input schemas, readers and the Parquet tables maintained by jobs."""
