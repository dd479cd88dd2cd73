"""Spark jobs that turn partner files, event streams and change feeds into trusted tables."""

__version__ = "0.1.0"
