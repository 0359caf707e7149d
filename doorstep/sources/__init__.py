"""Readers for external sources: databases, Parquet directories and CSV exports."""
