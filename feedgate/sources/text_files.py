"""Read text and CSV files with each row's file path and line number, regardless of input splits.

A task only knows a row's position within its own file block. Rows are materialized with those
positions, then shifted by a per-block offset derived from a running sum of block row counts.
No task needs to read a whole file.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.storage import objects
from feedgate.storage.scratch import materialize

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst|zstd)\z"
_BLOCK_KEYS = ["file_path", "_block_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_path`, `line_number` (1-based) and `line` for each physical line, even if empty.

    The LF or CRLF terminator is stripped. Lines are otherwise returned unchanged.
    """
    scan_df = _with_positions(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    block_stats_df = scan_df.groupBy(*_BLOCK_KEYS, "_file_size").agg(
        F.min("_position").alias("_first_position"),
        F.count("*").alias("_rows"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
    )
    # Spark's line reader strips a leading byte order mark (BOM). Detect it from the gap between
    # file size and total line bytes: three bytes, or two if the last line has no terminator.
    missing_bytes = F.col("_file_size") - F.sum("_bytes").over(
        Window.partitionBy("file_path")
    )
    has_bom = missing_bytes.isin(2, 3) & ~F.col("file_path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    lines_df = _with_line_numbers(
        scan_df, block_stats_df.withColumn("_had_mark", has_bom)
    )

    value = F.col("value")
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    bom = F.when(F.col("_had_mark") & (F.col("line_number") == 1), _BYTE_ORDER_MARK)
    return lines_df.select(
        "file_path", "line_number", F.concat_ws("", bom, text).alias("line")
    )


def read_line_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered, line-aligned blocks in the `operators.csv_blocks` layout.

    Spark's reader splits and decompresses the files. It strips a leading BOM and skips empty files
    and file names starting with `_` or `.`.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    schema = "file_path string, block bigint, content binary"
    blocks_df = lines_df.mapInArrow(partial(_join_lines, objects.BLOCK_BYTES), schema)
    return materialize(blocks_df, "line_blocks").withColumn("is_whole", F.lit(False))


def _join_lines(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_counts = Counter()
    for batch in batches:
        splits = pa.Table.from_batches([batch]).group_by(
            batch.schema.names[:2], use_threads=False
        )
        for path, split_start, lines in zip(
            *splits.aggregate([("value", "list")]).columns, strict=True
        ):
            lines_per_block = len(lines) * block_bytes // lines.values.nbytes + 1
            for start in range(0, len(lines), lines_per_block):
                content = b"\n".join(
                    [*lines.values[start : start + lines_per_block].to_pylist(), b""]
                )
                # A split's line count can barely exceed its byte count, so this keeps file order.
                block_number = 2 * split_start.as_py() + block_counts[path, split_start]
                block_counts[path, split_start] += 1
                block = {
                    "file_path": path.as_py(),
                    "block": block_number,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([block])


def _with_positions(df: DataFrame) -> DataFrame:
    positioned_df = df.select(
        "value",
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("_file_size"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_position"),
    )
    # A retried task reads the same rows in the same order. A second scan might not, because
    # input splits depend on the number of active executors when the scan is planned.
    return materialize(positioned_df, "positioned_rows")


def _with_line_numbers(scan_df: DataFrame, block_stats_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("file_path").orderBy("_block_start")
    preceding_rows = F.sum("_rows").over(cumulative_window) - F.col("_rows")
    offsets_df = block_stats_df.withColumn(
        "_shift", preceding_rows + 1 - F.col("_first_position")
    )
    joined_df = scan_df.join(materialize(offsets_df, "block_shifts"), _BLOCK_KEYS)
    return joined_df.withColumn("line_number", F.col("_position") + F.col("_shift"))
