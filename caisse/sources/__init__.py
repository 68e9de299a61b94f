"""Readers and writers: Parquet tables, databases, message sinks, versioned loads."""
