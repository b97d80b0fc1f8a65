"""Readers: Parquet tables by name, order CSV lines, bus records, notifications, files and JDBC."""
