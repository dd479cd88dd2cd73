"""Storage utilities for Parquet tables, catalog entries, plain files and shared scratch space."""
