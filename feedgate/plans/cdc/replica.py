"""A persisted replica of a source table, and reconciliation checks for missing rows and changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import utc_date
from feedgate.operators.compare import compare_by_key
from feedgate.operators.unions import union_with_label
from feedgate.plans.cdc.changes import (
    CUSTOMERS,
    SourceTable,
    build_current_snapshot,
    latest_first_order,
    drop_deleted_rows,
    select_changes,
    find_unknown_operations,
)
from feedgate.runs import Run, run_concurrently
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Batch, UpsertTable, Table

STATUSES = ("match", "different", "missing_in_replica", "extra_in_replica")


class Replica:
    """Stores the latest change per key in `state` and rows with unknown operations in `review`.

    Deleted keys are kept as tombstones so that a late-arriving older change can't restore them.
    """

    def __init__(self, spark: SparkSession, root: str, source: SourceTable = CUSTOMERS):
        self.source = source
        self.state = UpsertTable(
            spark, join_path(root, "state"), source.keys, latest_first_order()
        )
        self.review = UpsertTable(spark, join_path(root, "review"), ["change_seq"])

    def apply(
        self, feed_df: DataFrame, batch: Batch | None = None, compact: bool = False
    ) -> None:
        """Upsert change feed rows. Idempotent and safe for out-of-order changes."""
        run_concurrently(
            feed_df.sparkSession,
            lambda: self.state.upsert(
                select_changes(feed_df, self.source), batch, compact
            ),
            lambda: self.review.upsert(
                find_unknown_operations(feed_df, self.source), batch
            ),
        )

    def read(self) -> DataFrame:
        """Return the replica's current rows, excluding deleted keys."""
        return drop_deleted_rows(self.state.read())


def load_replica(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    source: SourceTable = CUSTOMERS,
) -> DataFrame:
    """Initialize the replica from the full load, merge subsequent changes and return it."""
    feed_df = spark.read.schema(source.feed_schema).parquet(feed_path)
    replica = Replica(spark, output_dir, source)
    is_full_load = F.col("op").isNull()
    replica.apply(feed_df.where(is_full_load))
    replica.apply(feed_df.where(~is_full_load), compact=True)
    return replica.read()


def validate_replica(
    feed_df: DataFrame,
    snapshot_df: DataFrame,
    snapshot_time: datetime,
    output_dir: str,
    source: SourceTable = CUSTOMERS,
) -> DataFrame:
    """Compare a source snapshot by key with the table rebuilt from changes up to `snapshot_time`.

    Writes the `compare_by_key` result to `keys` and returns it. Also appends a row to `summary`
    with both row counts and the count of each status.
    """
    changes_df = select_changes(feed_df, source).where(
        F.col("dms_timestamp") <= F.lit(snapshot_time)
    )
    comparison_df = compare_by_key(
        snapshot_df, build_current_snapshot(changes_df, source), source.keys
    )
    comparison_df = Table(feed_df.sparkSession, join_path(output_dir, "keys")).replace(
        comparison_df
    )
    summary_df = comparison_df.agg(
        F.count("source").alias("source_rows"),
        F.count("replica").alias("replica_rows"),
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES),
    )
    Table(feed_df.sparkSession, join_path(output_dir, "summary")).append(
        Run().stamp(summary_df)
    )
    return comparison_df


def compare_feeds(
    file_changes_df: DataFrame, topic_changes_df: DataFrame, key: str
) -> DataFrame:
    """Count, per day, the changes present in both feeds of a table and those missing from either.

    The inputs come from `select_changes` and `decode_messages`. Changes are deduplicated by key and
    log sequence number (LSN), and dated by the change files' timestamp when available.
    """
    in_files = F.col("in_files")
    in_topic = F.col("in_topic")
    changes_by_feed = {
        "files": file_changes_df.select(
            key, F.col("change_seq").alias("lsn"), "dms_timestamp"
        ),
        "topic": topic_changes_df.dropna(subset="lsn").select(key, "lsn", "changed_at"),
    }
    return (
        union_with_label("feed", changes_by_feed)
        .groupBy(key, "lsn")
        .agg(
            F.bool_or(F.col("feed") == "files").alias("in_files"),
            F.bool_or(F.col("feed") == "topic").alias("in_topic"),
            utc_date(F.coalesce(F.min("dms_timestamp"), F.min("changed_at"))).alias(
                "change_date"
            ),
        )
        .groupBy("change_date")
        .agg(
            F.count_if(in_files & in_topic).alias("in_both"),
            F.count_if(~in_files).alias("missing_in_files"),
            F.count_if(~in_topic).alias("missing_in_topic"),
            F.min(F.when(in_files != in_topic, F.col("lsn"))).alias(
                "first_missing_lsn"
            ),
        )
    )
