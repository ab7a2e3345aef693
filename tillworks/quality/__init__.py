"""Data quality checks and profiling for extracts and loaded tables."""
