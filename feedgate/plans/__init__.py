"""Batch jobs, one package per pipeline.

Each package's `queries` module runs its jobs on a directory of landed tables with the default
parameters. Every function in it takes `(spark, data_dir)` and returns a DataFrame.
"""
