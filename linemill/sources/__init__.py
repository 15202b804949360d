"""I/O for text files, Parquet tables and the shared scratch folder."""
