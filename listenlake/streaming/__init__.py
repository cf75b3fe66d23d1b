"""Structured Streaming ingest from the message topic into the Parquet lake."""
