"""Downstream outputs of a change feed: an SCD Type 2 dimension and daily net change extracts."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.functions.times import DAY, utc_date
from feedgate.operators.history import build_scd2_history
from feedgate.operators.unions import union_all
from feedgate.plans.cdc.changes import CHANGE_ORDER, SourceTable
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Table


def build_history(
    changes_df: DataFrame, source: SourceTable, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD2 history: one numbered version per key and period of unchanged `tracked` values."""
    return build_scd2_history(changes_df, source.keys, CHANGE_ORDER, tracked)


def compute_net_changes(changes_df: DataFrame, source: SourceTable) -> DataFrame:
    """Collapse changes into one net insert, update or delete per key and UTC day.

    Changes are aggregated by day first, so the window holds at most one row per calendar day.
    """
    last_change = F.max_by(
        F.struct("is_deleted", *source.values), F.struct(*CHANGE_ORDER)
    )
    key_window = Window.partitionBy(*source.keys).orderBy("extract_date")
    existed = ~F.lag("last.is_deleted", default=True).over(key_window)
    exists = ~F.col("last.is_deleted")
    net_op = (
        F.when(existed & exists, "update")
        .when(exists, "insert")
        .when(existed, "delete")
    )
    return (
        changes_df.distinct()
        .groupBy(utc_date("dms_timestamp").alias("extract_date"), *source.keys)
        .agg(last_change.alias("last"), F.count("*").alias("change_count"))
        .select(
            "extract_date",
            *source.keys,
            net_op.alias("net_op"),
            "last.*",
            "change_count"
        )
        .where(F.col("net_op").isNotNull())
        .drop("is_deleted")
    )


class DailyExtracts:
    """A table of net changes partitioned by day, with a watermark for the last finalized day."""

    def __init__(self, spark: SparkSession, root: str):
        self.extracts = Table(
            spark, join_path(root, "extracts"), partition_by="extract_date"
        )
        self.watermarks = Table(spark, join_path(root, "watermarks"))

    def watermark(self) -> date | None:
        """Return the last finalized extract date, if any."""
        if not self.watermarks.exists():
            return None
        return self.watermarks.read().agg(F.max("extract_date")).first()[0]

    def advance(
        self, changes_df: DataFrame, source: SourceTable, through: date | None = None
    ) -> None:
        """Extract the days after the watermark up to `through`, the last complete day.

        Without `through`, the latest day may still receive changes. It is written but stays ahead
        of the watermark, so the next run overwrites it. The watermark advances only after the
        extracts are written; if a run fails in between, the next one overwrites those days too.
        """
        watermark = self.watermark()
        extract_date = F.col("extract_date")
        is_new = extract_date > watermark if watermark else F.lit(True)
        if through:
            changes_df = changes_df.where(F.col("dms_timestamp") < _end_of_day(through))
        if watermark:
            recent_df = changes_df.where(
                F.col("dms_timestamp") >= _end_of_day(watermark)
            )
            changes_df = union_all(
                [recent_df, self._last_handed_over(source, watermark)]
            )
        self.extracts.replace_where(
            is_new, compute_net_changes(changes_df, source).where(is_new)
        )
        new_watermark = F.date_sub(F.max(extract_date), 0 if through else 1)
        self.watermarks.append(
            self.extracts.read().agg(new_watermark.alias("extract_date"))
        )

    def _last_handed_over(self, source: SourceTable, watermark: date) -> DataFrame:
        """Return each key's `is_deleted` as of the watermark, as a synthetic change on that day."""
        return (
            self.extracts.read()
            .where(F.col("extract_date") <= watermark)
            .groupBy(*source.keys)
            .agg(
                F.max_by(F.col("net_op") == "delete", "extract_date").alias(
                    "is_deleted"
                )
            )
            .withColumn("dms_timestamp", F.lit(_end_of_day(watermark) - DAY))
        )


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC) + DAY
