"""Read batch inputs from either raw source files or their landed table.

A path that ends in `.parquet` is a landed table. Any other path is a file, directory or glob of raw
source files. Both produce the same columns, so jobs can use them interchangeably.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.csv_files import CsvFeed, read_csv_feed
from feedgate.sources.landed import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    is_landed,
    read_landed,
)
from feedgate.sources.text_files import read_lines

_DELIVERY_ID_PATTERN = r"(?<=/delivery_id=)\d+(?=/[^/]+\z)"


def read_partner_customers(spark: SparkSession, path: str) -> CsvFeed:
    """Read customer records keyed by `delivery_id` and `line_number`, with all fields as strings.

    Pass a single CSV file, treated as delivery 1, or `delivery_id=N` directories of one file each.
    """
    if is_landed(path):
        return CsvFeed(read_landed(spark, path, "partner_customers"))
    records, files = read_csv_feed(spark, path, CUSTOMER_FIELDS)
    return CsvFeed(_with_delivery_id(records, files), files)


def read_partner_events(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed JSON Lines keyed by `delivery_id` and `line_number`.

    Expects the same directory layout as `read_partner_customers`.
    """
    if is_landed(path):
        return read_landed(spark, path, "partner_events")
    lines = read_lines(spark, path)
    return _with_delivery_id(lines, lines.select("file_path").distinct())


def read_order_files(spark: SparkSession, path: str) -> CsvFeed:
    """Read order records keyed by `source_file` and `line_number`, with all fields as strings."""
    if is_landed(path):
        return CsvFeed(read_landed(spark, path, "order_feed"))
    feed = read_csv_feed(spark, path, ORDER_FIELDS)
    return CsvFeed(*(df.withColumnRenamed("file_path", "source_file") for df in feed))


def read_warehouse_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw order export lines keyed by `source_file` and `line_number`, including headers."""
    if is_landed(path):
        return read_landed(spark, path, "warehouse_lines")
    return read_lines(spark, path).withColumnRenamed("file_path", "source_file")


def _with_delivery_id(df: DataFrame, files: DataFrame) -> DataFrame:
    id_from_path = F.regexp_substr("file_path", F.lit(_DELIVERY_ID_PATTERN)).cast(
        "bigint"
    )
    file_count, delivery_count = files.agg(
        F.count("*"), F.count_distinct(id_from_path)
    ).first()
    if file_count not in (1, delivery_count):
        raise ValueError("several files need a folder delivery_id=N each")
    delivery_id = F.coalesce(id_from_path, F.lit(1)).alias("delivery_id")
    return df.select(delivery_id, "*").drop("file_path")
