"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.runs import generate_unique_name
from feedgate.storage.scratch import materialize

CHUNK_BYTES = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]
_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)


def sanitise_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_digest(column: Column | str) -> Column:
    """Return a text's join key: its hex SHA-256, truncated to 128 bits. Null hashes as empty."""
    return F.substring(F.sha2(F.coalesce(column, F.lit("")), 256), 1, 32)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory and clean up its upstream shuffle files.

    Those files are never read again, so a job's peak disk usage is that of its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_name = generate_unique_name("fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and add `build_columns(lookup_row)`; the row is null if unmatched.

    `join_keys` maps `lookup_df` columns to expressions over `df`, and the join is null-safe.
    Materialise `lookup_df` first so Spark knows its size and can split a skewed key across tasks.
    """
    temp_name = generate_unique_name("fact")
    lookup_row = F.col(temp_name)
    # Precompute the join keys so Spark can prune their source columns before the shuffle.
    key_columns = {f"{temp_name}_{column}": key for column, key in join_keys.items()}
    join_conditions = [
        F.col(f"{temp_name}_{column}").eqNullSafe(lookup_row[column])
        for column in join_keys
    ]
    joined = df.withColumns(key_columns).join(
        lookup_df.select(F.struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined.withColumns(build_columns(lookup_row)).drop(temp_name, *key_columns)


def split_batches(
    batches: Iterable[_Rows], max_bytes: int = CHUNK_BYTES
) -> Iterator[_Rows]:
    """Recursively halve Arrow batches until each chunk fits in `max_bytes` or is a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from split_batches([batch[:mid], batch[mid:]], max_bytes)
        elif len(batch):
            yield batch


def map_chunks(
    column: Column,
    function: Callable[[Arrays], Arrays],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF. It takes a task's chunks and yields one result for each."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return function(split_batches(batches, max_bytes))

    return F.arrow_udf(apply_to_chunks, result_type)(column)
