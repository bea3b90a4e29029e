"""Readers and writers: Parquet tables, REST responses, JDBC tables, image files."""
