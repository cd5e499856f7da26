"""Data sources: Parquet tables, a relational database, and landed API replies and files."""
