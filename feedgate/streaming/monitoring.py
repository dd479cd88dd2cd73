"""Real-time metrics for the envelope stream: hourly alert counts and per-shard health."""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.functions.numbers import percent
from feedgate.functions.times import HOUR, elapsed, window_start
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Batch, UpsertTable, Table
from feedgate.streaming.envelopes import validate_envelopes
from feedgate.streaming.runner import (
    WINDOW_DATE_COLUMN,
    Stream,
    cached,
    refresh_windows,
    with_window_date,
)


class AlertCounts:
    """Aggregates alerts by arrival hour and error to keep high alert volumes readable."""

    def __init__(self, spark: SparkSession, root: str):
        self.alerts = UpsertTable(
            spark,
            join_path(root, "alerts"),
            ["record_seq"],
            partition_by=WINDOW_DATE_COLUMN,
        )
        self.hours = Table(spark, join_path(root, "hours"), WINDOW_DATE_COLUMN)

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that updates the counts. Late rows always count in their original hour."""
        return stream.consume("stream_records", self._update)

    def read(self) -> DataFrame:
        """Return the current hourly alert counts."""
        return self.hours.read().drop(WINDOW_DATE_COLUMN)

    def _update(self, envelopes_df: DataFrame, batch: Batch) -> None:
        hour = window_start("arrived_at", HOUR).alias("window_start")
        invalid_df = (
            validate_envelopes(envelopes_df)
            .select(hour, "record_seq", "error")
            .dropna(subset="error")
        )
        with cached(with_window_date(invalid_df)) as alerts:
            self.alerts.upsert(alerts, batch)
            refresh_windows(self.hours, self.alerts, alerts, _count_alerts, batch)


class ShardMetrics:
    """Tracks throughput, errors and redeliveries per channel and window, plus per-batch metrics."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_duration: timedelta = timedelta(minutes=10),
    ):
        self.width = window_duration
        self.deliveries = Table(
            spark, join_path(root, "deliveries"), WINDOW_DATE_COLUMN
        )
        self.windows = Table(spark, join_path(root, "windows"), WINDOW_DATE_COLUMN)
        self.batches = Table(spark, join_path(root, "batches"))

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that updates `windows` and appends one row per micro-batch to `batches`."""
        return stream.consume("stream_records", self._update)

    def read(self) -> DataFrame:
        """Return the current metrics per channel and window."""
        return self.windows.read().drop(WINDOW_DATE_COLUMN)

    def _update(self, envelopes_df: DataFrame, batch: Batch) -> None:
        start_time = time.monotonic()
        deliveries_df = validate_envelopes(envelopes_df).select(
            F.coalesce("shard_id", F.lit("queue")).alias("channel"),
            window_start("arrived_at", self.width).alias("window_start"),
            "record_seq",
            F.col("error").isNotNull().alias("is_error"),
            "arrived_at",
        )
        with cached(with_window_date(deliveries_df)) as deliveries_df:
            self.deliveries.append(deliveries_df.drop("arrived_at"), batch)
            refresh_windows(
                self.windows,
                self.deliveries,
                deliveries_df,
                _aggregate_shard_metrics,
                batch,
            )
            elapsed_seconds = time.monotonic() - start_time
            batch_metrics_df = deliveries_df.agg(
                F.lit(batch.number).alias("batch_number"),
                F.count("*").alias("input_rows"),
                (F.count("*") / elapsed_seconds).alias("rows_per_second"),
                elapsed(F.min("arrived_at"), F.lit(datetime.now(UTC))).alias(
                    "max_lag_seconds"
                ),
            )
            self.batches.append(batch_metrics_df, batch)


def _count_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("window_start", "error").agg(
        F.count("*").alias("alert_count"),
        F.min("record_seq").alias("first_record_seq"),
        F.max("record_seq").alias("last_record_seq"),
    )


def _aggregate_shard_metrics(deliveries: DataFrame) -> DataFrame:
    record_count = F.count("*")
    error_count = F.count_if("is_error")
    return (
        deliveries.groupBy("channel", "window_start", "record_seq", "is_error")
        .count()
        .groupBy("channel", "window_start")
        .agg(
            F.sum("count").alias("delivered_rows"),
            record_count.alias("record_count"),
            error_count.alias("error_count"),
            percent(error_count, record_count).alias("error_percent"),
            F.max("record_seq").alias("max_record_seq"),
        )
    )
