"""Partitioning helpers and optimizer barriers for expensive per-row computations."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.storage.paths import input_files, size_in_bytes

# Spark's minimum file split size is 4 MB, so less input than this per core leaves cores idle.
_BYTES_PER_CORE = 3_000_000
_MIN_SHUFFLE_BYTES = 1_000_000
_MAX_FILES = 64
_MAX_BYTES = 256_000_000
# Per-row sort overhead in addition to the text: keys, offsets and pointers.
_SORT_BYTES_PER_ROW = 100
_SORT_BYTES_PER_TASK = 64_000_000


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split.

    Large inputs, and tiny ones that aren't worth a shuffle, are returned unchanged.
    """
    size_bytes = get_small_input_bytes(rows)
    return (
        rows.repartition(_get_default_parallelism(rows))
        if size_bytes and size_bytes >= _MIN_SHUFFLE_BYTES
        else rows
    )


def repartition_micro_batch(rows: DataFrame) -> DataFrame:
    """Repartition a micro-batch across all cores if it would use at most half of them.

    Unlike `repartition_small_input`, this uses the partition count, as input files are unavailable.
    """
    parallelism = _get_default_parallelism(rows)
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() * 2 <= parallelism
        else rows
    )


def estimate_sort_partitions(rows: DataFrame, text: str) -> int:
    """Estimate the partition count needed to bound how much of the `text` column each task sorts.

    Spark sizes tasks by compressed bytes, but repetitive text is many times larger in memory.
    """
    size_bytes = (
        rows.agg(F.sum(F.octet_length(text) + _SORT_BYTES_PER_ROW)).first()[0] or 0
    )
    return max(_get_default_parallelism(rows), ceil(size_bytes / _SORT_BYTES_PER_TASK))


def repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Repartition so that small output partitions get one file and skewed ones get many writers.

    The rebalance hint does this, but would write all partitions of a small input in a single task.
    """
    if get_small_input_bytes(rows):
        return rows.repartition(_get_default_parallelism(rows), partition_by)
    return rows.hint("rebalance", partition_by)


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the given columns (default: all).

    Predicate pushdown inlines projected expressions into the filter, which repeats work such as
    parsing for every reference. Generator output is never inlined, so it acts as a barrier.
    """
    names = names or tuple(rows.columns)
    other_columns = [name for name in rows.columns if name not in names]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*names)))).select(
        *rows.columns
    )


def get_small_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the input files if they are known to be few and small, else None."""
    files = input_files(rows, _MAX_FILES)
    if files is None:
        return None
    total_bytes = sum(size_in_bytes(rows.sparkSession, file) for file in files)
    return (
        total_bytes
        if total_bytes
        < min(_BYTES_PER_CORE * _get_default_parallelism(rows), _MAX_BYTES)
        else None
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
