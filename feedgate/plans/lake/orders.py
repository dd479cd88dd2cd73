"""Cast and deduplicate raw orders, and publish them partitioned by order date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.checks import ValidationRules, first_failure
from feedgate.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    sum_money_or_zero,
    parse_decimal,
)
from feedgate.functions.text import folded, is_blank, safe_file_name, trimmed
from feedgate.functions.times import parse_date
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup, materialize_for_join
from feedgate.operators.layout import repartition_for_write
from feedgate.sources.csv_files import STATUS_READABLE, extra_columns
from feedgate.sources.feeds import read_order_files
from feedgate.sources.landed import ORDER_FIELDS
from feedgate.storage.catalog import register_external_table
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.scratch import save

ARRIVAL_ORDER = ["source_file", "line_number"]


def cast_orders(records: DataFrame) -> DataFrame:
    """Normalise the email and parse the date and amount, using null for invalid values.

    The `raw` struct preserves the original strings.
    """
    normalised = records.withColumns(
        {
            "raw": F.struct(*ORDER_FIELDS),
            "email": folded("email"),
            "order_date": trimmed("order_date"),
            "amount": trimmed("amount"),
        }
    )
    return normalised.withColumns(
        {
            "order_date": parse_date(F.col("order_date")),
            "amount": parse_decimal(F.col("amount")),
        }
    )


def parse_requirements() -> ValidationRules:
    """Return validation rules for typed orders: date and amount must be blank or parseable."""
    return {
        "INVALID_ORDER_DATE": F.col("order_date").isNotNull()
        | is_blank("raw.order_date"),
        "INVALID_AMOUNT": F.col("amount").isNotNull() | is_blank("raw.amount"),
    }


def curate_orders(records: DataFrame) -> DataFrame:
    """Deduplicate by order id, keeping the first record to arrive, and cast the result.

    All records with a null id are treated as a single order.
    """
    deduplicated = get_first_per_key(records, ["order_id"], ARRIVAL_ORDER)
    return cast_orders(deduplicated).select(*ORDER_FIELDS, *extra_columns(records))


def write_by_date(orders: DataFrame, path: str) -> None:
    """Write the orders to a new directory as Parquet, partitioned by order date."""
    repartition_for_write(orders, "order_date").write.partitionBy("order_date").parquet(
        path
    )


def load_orders(
    spark: SparkSession, input_path: str, output_dir: str, table: str
) -> DataFrame:
    """Overwrite the lake with the orders from all files, register it as `table` and return it.

    Files that are unreadable or missing a column are listed in the release's `_file_faults`.
    """
    feed = read_order_files(spark, input_path)
    orders = curate_orders(feed.records)
    with new_release(spark, output_dir) as release:
        write_by_date(orders, release)
        feed.write_faults(release)
    return register_external_table(
        spark, table, orders.schema, release, partition_by="order_date"
    )


def load_orders_strictly(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load each order file independently, rejecting any file with an invalid date or amount.

    In the new release, each loaded file has a directory under `files`. Returns one row per file,
    including the first invalid line, its reason and its value for failed files. These details are
    also saved in `report`. A file that is not readable CSV or is missing a column fails at its
    header line.
    """
    records, files = read_order_files(spark, input_path)
    typed_orders = cast_orders(records)
    columns = (*ORDER_FIELDS, *extra_columns(records))
    validation_results = (
        _validate_files(typed_orders)
        if files is None
        else _apply_file_errors(_validate_files(typed_orders), files)
    )
    with new_release(spark, output_dir) as release:
        report = save(validation_results, join_path(release, "report"))
        failed_files = report.where(F.col("status") == "failed").select("source_file")
        orders = get_first_per_key(
            lookup(
                typed_orders,
                materialize_for_join(failed_files),
                ["source_file"],
                "left_anti",
            ).drop("raw"),
            ["source_file", "order_id"],
            ["line_number"],
        ).select(
            "source_file", *columns, safe_file_name(F.col("source_file")).alias("file")
        )
        written_orders = save(
            repartition_for_write(orders, "file"), join_path(release, "files"), "file"
        )

    written_totals = written_orders.groupBy("source_file").agg(
        F.count("*").alias("written_records"),
        sum_money_or_zero("amount").alias("total"),
    )
    is_unwritten = F.col("written_records").isNull()
    amount = F.when(is_unwritten, F.lit(0).cast(MONEY_TOTAL_TYPE)).otherwise(
        F.col("total")
    )
    return (
        report.join(written_totals, "source_file", "left")
        .select(*report.columns, "written_records", amount.alias("written_amount"))
        .fillna(0, "written_records")
    )


def compute_daily_revenue(
    spark: SparkSession, table: str, start_date: date, end_date: date
) -> DataFrame:
    """Return daily order count, customer count and revenue, pruning out-of-range partitions."""
    return (
        spark.table(table)
        .where(F.col("order_date").between(start_date, end_date))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_money("amount").alias("revenue"),
        )
    )


def _apply_file_errors(validation_results: DataFrame, files: DataFrame) -> DataFrame:
    """Override each file's record validation result with its file-level error, if it has one."""
    file_error = F.when(F.col("status") != STATUS_READABLE, F.upper("status")).when(
        F.size("missing_columns") > 0, "MISSING_COLUMN"
    )
    file_errors = files.select(
        "source_file", file_error.alias("fault"), "missing_columns"
    )
    error_values = {
        "status": F.lit("failed"),
        "first_bad_line": F.lit(1),
        "reason": F.col("fault"),
        "bad_value": F.array_join("missing_columns", ","),
    }
    is_valid_file = F.col("fault").isNull()
    overrides = {
        name: F.when(is_valid_file, F.col(name)).otherwise(value)
        for name, value in error_values.items()
    }
    return (
        file_errors.join(validation_results, "source_file", "left")
        .fillna({"status": "loaded", "input_records": 0})
        .withColumns(overrides)
        .select(*validation_results.columns)
    )


def _validate_files(typed_orders: DataFrame) -> DataFrame:
    reason = F.col("reason")
    bad_line = F.when(reason.isNotNull(), F.col("line_number"))
    bad_value = F.when(reason == "INVALID_AMOUNT", F.col("raw.amount")).otherwise(
        F.col("raw.order_date")
    )
    return (
        typed_orders.withColumn("reason", first_failure(parse_requirements()))
        .groupBy("source_file")
        .agg(
            F.when(F.count(reason) > 0, "failed").otherwise("loaded").alias("status"),
            F.count("*").alias("input_records"),
            F.min(bad_line).alias("first_bad_line"),
            F.min_by(reason, bad_line).alias("reason"),
            F.min_by(bad_value, bad_line).alias("bad_value"),
        )
    )
