"""Readers and writers: declared-schema source tables, CSV staging, JDBC, and
the versioned Parquet warehouse."""
