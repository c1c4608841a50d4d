"""Partitioned, sorted Parquet tables with atomic loads and rewrites."""
