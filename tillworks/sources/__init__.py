"""Data sources and sinks: CSV extracts, stored tables and relational databases."""
