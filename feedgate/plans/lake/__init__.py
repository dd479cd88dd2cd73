"""Load, merge, audit and maintain the partitioned Parquet tables of the orders data lake."""
