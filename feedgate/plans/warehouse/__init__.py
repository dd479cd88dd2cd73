"""Warehouse jobs: bulk-load order exports into a typed table, then build and test models on it."""
