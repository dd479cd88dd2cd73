"""Brute-force reference implementations of the jobs: row-by-row Python sharing no library code.

Each reference function is named after the query it validates, takes `Tables` and returns tuples
in the query's column order.
"""
