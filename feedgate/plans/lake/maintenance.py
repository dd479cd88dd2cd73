"""Compact lake tables and convert them to other file formats without changing their data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from feedgate.operators.compare import count_row_occurrences
from feedgate.operators.joins import lookup, materialize_for_join
from feedgate.runs import run_concurrently
from feedgate.storage.formats import FORMATS, read_lossless, write_lossless
from feedgate.storage.paths import join_path, size_in_bytes
from feedgate.storage.releases import new_release


@dataclass(frozen=True)
class FileLayout:
    """The physical layout of a table. Partition columns must not be null."""

    partition_by: Sequence[str]
    sort_by: Sequence[str]
    max_rows_per_file: int = 1_000_000
    compression: str = "zstd"


def compact(df: DataFrame, path: str, layout: FileLayout) -> DataFrame:
    """Compact the rows into sorted files in a new directory, and return a scan of it.

    Each partition is hashed into one bucket per required file, so a skewed partition is written by
    many tasks. An oversized bucket rolls over into an extra file, which keeps the file count
    below twice the minimum.
    """
    partition_columns = list(layout.partition_by)
    file_counts = df.groupBy(*partition_columns).agg(
        F.ceil(F.count("*") / layout.max_rows_per_file).alias("_files")
    )
    bucket = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    (
        lookup(df, materialize_for_join(file_counts), partition_columns)
        .repartition(*partition_columns, bucket)
        .select(*df.columns)
        .sortWithinPartitions(*partition_columns, *layout.sort_by)
        .write.partitionBy(*partition_columns)
        .options(
            maxRecordsPerFile=layout.max_rows_per_file, compression=layout.compression
        )
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add `order_month` as `YYYY-MM`, or `unknown` for an order without a date."""
    month = F.substring(F.col("order_date").cast("string"), 1, 7)
    return orders.withColumn("order_month", F.coalesce(month, F.lit("unknown")))


def summarise_months(compacted: DataFrame) -> DataFrame:
    """Return the row count, total amount, customer id range and data file count per month.

    `compacted` must be a file scan, as returned by `compact`.
    """
    return compacted.groupBy("order_month").agg(
        F.count("*").alias("record_count"),
        sum_money("amount").alias("total_amount"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )


def convert_formats(
    orders: DataFrame, output_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Write the orders to one directory per format, and compare each copy with the original.

    All copies are compared in a single shuffle. `mismatched_rows` is 0 for a lossless copy.
    """
    spark = orders.sparkSession
    with new_release(spark, output_dir) as release:
        paths = {
            file_format: join_path(release, file_format) for file_format in formats
        }
        writes = (
            partial(write_lossless, orders, paths[file_format], file_format)
            for file_format in formats
        )
        run_concurrently(spark, *writes)
    copies = {
        file_format: read_lossless(
            spark, paths[file_format], file_format, orders.schema
        )
        for file_format in formats
    }
    nulls_in_row = sum(F.col(name).isNull().cast("int") for name in orders.columns)

    def build_format_metrics(file_format: str) -> Column:
        occurrences = F.col(file_format)
        totals = {
            "record_count": F.sum(occurrences),
            "null_values": F.sum(occurrences * nulls_in_row),
            "total_amount": F.sum(occurrences * F.col("amount")).try_cast(
                MONEY_TOTAL_TYPE
            ),
            "mismatched_rows": F.sum(F.abs(occurrences - F.col("original"))),
        }
        return F.struct(
            F.lit(file_format).alias("file_format"),
            *(
                F.coalesce(total, F.lit(0)).alias(name)
                for name, total in totals.items()
            ),
            F.lit(size_in_bytes(spark, paths[file_format]))
            .cast("bigint")
            .alias("size_bytes"),
        )

    return (
        count_row_occurrences({"original": orders, **copies}, orders.columns)
        .agg(F.array(*map(build_format_metrics, formats)).alias("formats"))
        .select(F.inline("formats"))
    )
