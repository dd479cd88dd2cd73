"""Skew-resistant row numbers and lag values per key, without a window over the whole key.

A window sends all rows for a key to one task. Here the rows are range-partitioned into slices of
similar size and processed per slice, with a few summary rows carrying state across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.storage.scratch import materialize

SLICE = "_slice"


class RangeSlices:
    """Rows range-partitioned by non-null keys and sort order, with non-decreasing slice IDs.

    A hot key spans many slices. Boundaries come from sampling, so the rows are materialized to keep
    them stable. Only the first and last key of a slice can span other slices, so boundary summaries
    have at most two rows per shuffle partition. That bound makes them safe to broadcast.

    `apart` holds `rows` with one partition per slice, ready for the `within` window. Otherwise that
    window would hash-partition the slice IDs and assign several slices to the same task.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            SLICE, F.spark_partition_id()
        )
        self.rows = materialize(sliced_df, "slices")
        num_slices = (self.rows.agg(F.max(SLICE)).first()[0] or 0) + 1
        self.apart = self.rows.repartitionById(num_slices, SLICE)
        self.keys, self.order = list(keys), list(order)
        self.within = Window.partitionBy(*keys, SLICE).orderBy(*order)
        self.across = Window.partitionBy(*keys).orderBy(SLICE)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

    def summarise_ends(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate sliced rows by key and slice, for the first and last key of each slice."""
        slice_key = F.struct(*self.keys, SLICE)
        bounds_df = self.rows.groupBy(SLICE).agg(
            F.array(F.min(slice_key), F.max(slice_key)).alias("ends")
        )
        boundary_keys_df = F.broadcast(bounds_df.select(F.inline("ends")))
        boundary_rows_df = df.join(
            boundary_keys_df, boundary_keys_df.columns, "left_semi"
        )
        return boundary_rows_df.groupBy(*boundary_keys_df.columns).agg(*aggregates)

    def carry(self, df: DataFrame, summary_df: DataFrame, **exprs: Column) -> DataFrame:
        """Join columns computed over `summarise_ends` to sliced rows; null for interior keys."""
        aliased_cols = (expr.alias(name) for name, expr in exprs.items())
        boundary_state_df = summary_df.select(*self.keys, SLICE, *aliased_cols)
        return df.join(F.broadcast(boundary_state_df), [*self.keys, SLICE], "left")

    def with_previous(self, value_col: str, output_col: str) -> DataFrame:
        """Return the sliced rows with the lag of `value_col` per key, null for a key's first row.

        The value itself must not be null; wrap nullable values in a struct.
        """
        last_value = F.max_by(value_col, F.struct(*self.order)).alias("_last")
        summary_df = self.summarise_ends(self.rows, last_value)
        df = self.carry(
            self.apart, summary_df, _carried=F.lag("_last").over(self.across)
        )
        previous_value = F.coalesce(
            F.lag(value_col).over(self.within), F.col("_carried")
        )
        return df.select(*self.rows.columns, previous_value.alias(output_col))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per non-null key. Only identical rows may tie in the sort order."""
    slices = RangeSlices(df, keys, order)
    counts_df = slices.summarise_ends(slices.rows, F.count("*").alias("_size"))
    offset_df = slices.carry(
        slices.apart, counts_df, _offset=F.sum("_size").over(slices.earlier)
    )
    row_number = F.coalesce("_offset", F.lit(0)) + F.row_number().over(slices.within)
    return offset_df.select(*df.columns, row_number.alias(output_col))
