"""Skew-tolerant DataFrame operators. None requires all rows for a key in a single task."""
