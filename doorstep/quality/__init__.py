"""Data quality tests, profiling and audits for source data."""
