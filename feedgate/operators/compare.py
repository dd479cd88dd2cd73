"""Reconcile tables that should contain the same rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import matching_condition_names
from feedgate.operators.unions import union_with_label


def compare_by_key(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, returning `status`, `differing_columns` and both rows per key.

    Keys must be unique on each side. The source's non-key columns are compared using null-safe
    equality.
    """
    value_columns = [name for name in source.columns if name not in keys]
    joined = source.select(*keys, F.struct(*value_columns).alias("source")).join(
        replica.select(*keys, F.struct(*value_columns).alias("replica")),
        list(keys),
        "full",
    )
    left, right = F.col("source"), F.col("replica")
    on_both_sides = left.isNotNull() & right.isNotNull()
    differing_columns = matching_condition_names(
        {
            name: on_both_sides & ~left[name].eqNullSafe(right[name])
            for name in value_columns
        }
    )
    status = (
        F.when(right.isNull(), "missing_in_replica")
        .when(left.isNull(), "extra_in_replica")
        .when(F.size("differing_columns") > 0, "different")
        .otherwise("match")
    )
    return joined.withColumn("differing_columns", differing_columns).withColumn(
        "status", status
    )


def count_row_occurrences(
    dfs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each distinct row, with one count column per input DataFrame."""
    counts = (F.count_if(F.col("_frame") == name).alias(name) for name in dfs)
    return union_with_label("_frame", dfs).groupBy(*columns).agg(*counts)
