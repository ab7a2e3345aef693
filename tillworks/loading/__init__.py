"""Ingestion jobs that load source extracts into tables."""
