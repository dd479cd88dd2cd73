"""Estimate daily and trailing-week active customers from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.times import utc_date
from feedgate.plans.partner.events import select_accepted_events
from feedgate.plans.partner.profiles import SKETCH_BITS
from feedgate.storage.tables import Batch, Table


def merge_daily_sketches(
    records: DataFrame, lines: DataFrame, path: str, batch: Batch | None = None
) -> DataFrame:
    """Merge new deliveries into the sketch table, one row per UTC day, and return the table.

    Pass a `batch` to make reruns idempotent; without one, a rerun double-counts its events.
    """
    table = Table(records.sparkSession, path)
    daily_sketches = (
        select_accepted_events(lines, records, "event_timestamp")
        .groupBy(utc_date("event_timestamp").alias("activity_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    if table.exists():
        daily_sketches = (
            daily_sketches.unionByName(table.read())
            .groupBy("activity_date")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.hll_union_agg("customers").alias("customers"),
            )
        )
    table.replace(daily_sketches, batch)
    return table.read()


def estimate_active_customers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct customers for each day with events and the trailing window ending on it."""
    is_window_end = F.col("days_later") == 0
    daily_estimate = F.hll_sketch_estimate("customers")
    return (
        sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("activity_date", "days_later").alias("activity_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("event_count"))).alias("event_count"),
            F.max(F.when(is_window_end, daily_estimate)).alias("daily_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "weekly_customers"
            ),
        )
        .where(F.col("event_count").isNotNull())
    )
