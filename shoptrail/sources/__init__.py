"""Readers for captures and stored tables, and the Parquet sinks the jobs write."""
