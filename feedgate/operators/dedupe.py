"""Deterministic deduplication: keep the first row per key, or flag the later rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup, materialize_for_join


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form one group.

    Spark also applies the top-1 window limit before the shuffle, so each task shuffles only one row
    for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def flag_duplicates(df: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """Add `is_repeat`, true if a row at an earlier position has the same keys and none is null.

    Only keys are aggregated and only duplicate keys are joined back, so `df` is not shuffled unless
    there are many duplicate keys. `df` is read twice and should be cheap to scan.
    """
    duplicate_keys = _find_duplicate_keys(df, keys, F.min(position).alias("_first"))
    is_duplicate = F.coalesce(position > F.col("_first"), F.lit(False))
    return lookup(df, duplicate_keys, keys).select(
        *df.columns, is_duplicate.alias("is_repeat")
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, ignoring rows with a null in any key column."""
    return lookup(df, _find_duplicate_keys(df, keys), keys, "left_semi")


def _find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return materialize_for_join(
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"), *aggregates)
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
