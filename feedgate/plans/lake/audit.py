"""Audit and reconcile the order records and amounts excluded by the data lake job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import all_failures
from feedgate.functions.numbers import MONEY_TOTAL_TYPE, sum_money_or_zero
from feedgate.operators.dedupe import flag_duplicates, find_duplicate_rows
from feedgate.operators.layout import computed_once
from feedgate.operators.unions import union_all
from feedgate.plans.lake.orders import (
    ARRIVAL_ORDER,
    curate_orders,
    parse_requirements,
    cast_orders,
    write_by_date,
)
from feedgate.runs import Run
from feedgate.storage.catalog import register_external_table
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.tables import Table

SCOPES = ("file", "day", "global")


class ReconciliationError(RuntimeError):
    """The written table failed reconciliation against its source and was not published."""


def quarantine_orders(records: DataFrame, path: str) -> DataFrame:
    """Write duplicate or malformed raw records to `path` with error codes, and return them."""
    error_codes = all_failures(
        {"DUPLICATE_ORDER_ID": ~F.col("is_repeat"), **parse_requirements()}
    )
    typed_orders = _cast_and_flag_duplicates(records)
    checked_records = typed_orders.select(
        *ARRIVAL_ORDER, error_codes.alias("error_codes"), "raw.*"
    )
    invalid_records = computed_once(checked_records, "error_codes").where(
        F.size("error_codes") > 0
    )
    return Table(records.sparkSession, path).replace(invalid_records)


def resolve_duplicates(records: DataFrame, scopes: Sequence[str] = SCOPES) -> DataFrame:
    """Report duplicate order IDs per file, per day or globally, with the record kept for each."""
    scope_values = {
        "file": F.col("source_file"),
        "day": F.coalesce(F.col("order_date").cast("string"), F.lit("")),
        "global": F.lit(""),
    }
    scope_map = F.map_from_arrays(
        F.lit(list(scopes)), F.array(*map(scope_values.get, scopes))
    )
    content = F.struct("customer_id", "email", "order_date", "amount")
    first_occurrence = F.min(F.struct(*ARRIVAL_ORDER))
    return (
        cast_orders(find_duplicate_rows(records, ["order_id"]))
        .select("*", F.explode(scope_map).alias("scope", "scope_value"))
        .groupBy("scope", "scope_value", "order_id")
        .agg(
            F.count("*").alias("record_count"),
            first_occurrence["source_file"].alias("kept_file"),
            first_occurrence["line_number"].alias("kept_line"),
            (F.min(content) != F.max(content)).alias("conflicting"),
        )
        .where(F.col("record_count") > 1)
    )


def reconcile_orders(records: DataFrame, curated: DataFrame) -> DataFrame:
    """Reconcile daily row counts and amounts between the deduplicated source and `curated`."""
    is_duplicate = F.col("is_repeat")
    source_daily = (
        _cast_and_flag_duplicates(records)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("source_records"),
            F.sum("amount").alias("source_amount"),
            F.count_if(is_duplicate).alias("excluded_records"),
            F.sum(F.when(is_duplicate, F.col("amount"))).alias("excluded_amount"),
        )
    )
    curated_daily = curated.groupBy("order_date").agg(
        F.count("*").alias("curated_records"),
        F.sum("amount").alias("curated_amount"),
        F.count_distinct(_null_safe_order_key()).alias("curated_keys"),
    )
    combined = union_all([source_daily, curated_daily])
    totals = (
        (
            sum_money_or_zero(name)
            if name.endswith("amount")
            else F.coalesce(F.sum(name), F.lit(0))
        )
        for name in combined.columns[1:]
    )
    difference = (
        F.col("source_amount") - F.col("excluded_amount") - F.col("curated_amount")
    )
    expected_count = F.col("source_records") - F.col("excluded_records")
    counts_match = (expected_count == F.col("curated_records")) & (
        expected_count == F.col("curated_keys")
    )
    return (
        combined.groupBy("order_date")
        .agg(*totals)
        .toDF(*combined.columns)
        .withColumn("difference", difference.try_cast(MONEY_TOTAL_TYPE))
        .withColumn("reconciles", F.col("difference").eqNullSafe(0) & counts_match)
    )


def publish_reconciled(
    records: DataFrame, output_dir: str, table_name: str, run: Run
) -> DataFrame:
    """Write a new release of the lake table and point `table_name` at it only if it reconciles.

    Daily results are appended to `reconciliation` regardless of outcome and returned on success.
    On a mismatch, readers stay on the previous release and `ReconciliationError` is raised.
    """
    spark = records.sparkSession
    orders = curate_orders(records)
    with new_release(spark, output_dir) as release_path:
        write_by_date(orders, release_path)
        daily_results = reconcile_orders(
            records, spark.read.schema(orders.schema).parquet(release_path)
        )
        audit_records = Table(spark, join_path(output_dir, "reconciliation")).append(
            run.stamp(daily_results)
        )
        if failure := audit_records.where("not reconciles").first():
            raise ReconciliationError(
                f"{release_path} differs from its source on {failure.order_date}"
            )
    register_external_table(
        spark, table_name, orders.schema, release_path, partition_by="order_date"
    )
    return audit_records.select(*daily_results.columns)


def _null_safe_order_key() -> Column:
    """Build a non-null key from the order ID so that null IDs compare as equal."""
    return F.concat_ws(":", F.lit("id"), "order_id")


def _cast_and_flag_duplicates(records: DataFrame) -> DataFrame:
    keyed_records = records.withColumn("order_key", _null_safe_order_key())
    return cast_orders(
        flag_duplicates(keyed_records, ["order_key"], F.struct(*ARRIVAL_ORDER))
    )
