"""CDC jobs for the customers table, run on a directory of landed tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.cdc.changes import CUSTOMERS, select_changes
from feedgate.plans.cdc.downstream import DailyExtracts, build_history
from feedgate.plans.cdc.replica import compare_feeds, load_replica, validate_replica
from feedgate.plans.cdc.topic import (
    CUSTOMER_TOPIC,
    decode_messages,
    compute_replication_lag,
)
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import scratch_dir
from feedgate.storage.tables import Table

SNAPSHOT_TAKEN_AT = datetime(2025, 4, 15, tzinfo=UTC)


def cdc_replica_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replica from the full load and all subsequent changes."""
    return load_replica(
        spark, landed_path(data_dir, "cdc_rows"), scratch_dir(spark, "replica")
    )


def cdc_replica_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica against the source snapshot by key."""
    feed_df = load(spark, data_dir, "cdc_rows")
    snapshot_df = load(spark, data_dir, "source_snapshot")
    output_dir = scratch_dir(spark, "replica_validation")
    return validate_replica(feed_df, snapshot_df, SNAPSHOT_TAKEN_AT, output_dir).select(
        "customer_id",
        "status",
        "differing_columns",
        F.col("source.email").alias("source_email"),
        F.col("replica.email").alias("replica_email"),
    )


def cdc_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 customer dimension, tracking email changes."""
    changes_df = select_changes(load(spark, data_dir, "cdc_rows"), CUSTOMERS)
    dimension_table = Table(spark, scratch_dir(spark, "dim_customer"))
    return dimension_table.replace(
        build_history(changes_df, CUSTOMERS, tracked=["email"])
    )


def cdc_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily extracts, with one net change per customer and day."""
    daily_extracts = DailyExtracts(spark, scratch_dir(spark, "daily_extracts"))
    daily_extracts.advance(
        select_changes(load(spark, data_dir, "cdc_rows"), CUSTOMERS), CUSTOMERS
    )
    return daily_extracts.extracts.read()


def cdc_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the customers topic into a typed change record."""
    return decode_messages(load(spark, data_dir, "cdc_topic"), CUSTOMER_TOPIC)


def cdc_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for the customers topic per day and partition."""
    return compute_replication_lag(load(spark, data_dir, "cdc_topic"), CUSTOMER_TOPIC)


def cdc_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change files with the topic, counting changes missing from each per day."""
    return compare_feeds(
        select_changes(load(spark, data_dir, "cdc_rows"), CUSTOMERS),
        decode_messages(load(spark, data_dir, "cdc_topic"), CUSTOMER_TOPIC),
        CUSTOMER_TOPIC.key,
    )
