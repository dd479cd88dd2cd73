"""Analytics stream jobs: line normalisation, a serving index, real-time totals and late events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.functions.numbers import sum_money_or_zero, parse_decimal
from feedgate.functions.text import trim_control_chars
from feedgate.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed,
    parse_timestamp,
    add_duration,
    window_start,
)
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.layout import computed_once
from feedgate.operators.members import extract_members
from feedgate.operators.unions import union_all
from feedgate.runs import run_concurrently
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Batch, UpsertTable, Table
from feedgate.streaming.runner import (
    WINDOW_DATE_COLUMN,
    Stream,
    cached,
    refresh_windows,
    with_window_date,
)

CONSOLE = "console"
EMITTED_LINES_SCHEMA = "record_seq bigint, shard_id string, line string"
ALLOWED_LATENESS = timedelta(minutes=10)
EVENT_FIELDS = {
    "event_id": "id",
    "event_time": "string",
    "category": "string",
    "amount": "number",
}


def start_normaliser(stream: Stream, sink: str) -> StreamingQuery:
    """Trim each line and write it to a Parquet directory (exactly once) or to `console`."""
    lines_df = stream.read("realtime_lines").withColumn(
        "line", trim_control_chars("line")
    )
    writer = lines_df.select("record_seq", "shard_id", "line").writeStream
    if sink == CONSOLE:
        return stream.start(writer.format(CONSOLE).option("truncate", False))
    return stream.start(writer.format("parquet").option("path", sink))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Extract `EVENT_FIELDS` and set `is_event` for JSON objects with an ID and valid timestamp."""
    parsed_df = (
        extract_members(
            lines_df.withColumn("text", trim_control_chars("line")),
            "text",
            EVENT_FIELDS,
        )
        .withColumn("event_time", parse_timestamp(F.col("event_time")))
        .withColumn("amount", parse_decimal(F.col("amount")))
        .select(*lines_df.columns, *EVENT_FIELDS)
    )
    is_event = (F.col("event_id") != "").eqNullSafe(True) & F.col(
        "event_time"
    ).isNotNull()
    return computed_once(parsed_df, "event_id", "event_time").withColumn(
        "is_event", is_event
    )


def estimate_lag_quantiles(lines_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 arrival lag per shard and hour using bounded-size sketches.

    Each estimate is an observed lag with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        parse_lines(lines_df)
        .where("is_event")
        .select(
            "record_seq",
            "shard_id",
            window_start("arrived_at", HOUR).alias("window_start"),
            elapsed("event_time", "arrived_at", MILLISECOND).alias("lag"),
        )
        .distinct()
        .groupBy("shard_id", "window_start")
        .agg(
            F.count("*").alias("event_count"),
            F.max("lag").alias("max_lag_ms"),
            *(
                quantiles[i].alias(f"p{pct}_lag_ms")
                for i, pct in enumerate((50, 95, 99))
            ),
        )
    )


class SearchIndex:
    """Stores the latest version of each event in `events` and invalid lines in `quarantine`."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = UpsertTable(
            spark, join_path(root, "events"), ["event_id"], [F.desc("record_seq")]
        )
        self.quarantine = UpsertTable(
            spark, join_path(root, "quarantine"), ["record_seq"]
        )

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that updates both tables."""
        return stream.consume("realtime_lines", self._update)

    def _update(self, lines_df: DataFrame, batch: Batch) -> None:
        with cached(parse_lines(lines_df)) as parsed_df:
            valid_df = parsed_df.where("is_event").select(*EVENT_FIELDS, "record_seq")
            invalid_df = parsed_df.where("not is_event").select(*lines_df.columns)
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.events.upsert(valid_df, batch),
                lambda: self.quarantine.upsert(invalid_df, batch),
            )


class MinuteTotals:
    """Aggregates the count and amount of on-time events by event-time minute and category.

    Lateness is based on each record's arrival time rather than a watermark, so a replay produces
    the same totals as the original run. Deduplication keeps the lowest `record_seq` per event.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.lateness = allowed_lateness
        dedupe_keys = ["window_start", "event_time", "event_id"]
        self.counted = UpsertTable(
            spark,
            join_path(root, "counted_events"),
            dedupe_keys,
            ["record_seq"],
            WINDOW_DATE_COLUMN,
        )
        self.totals = Table(spark, join_path(root, "totals"), WINDOW_DATE_COLUMN)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read().drop(WINDOW_DATE_COLUMN)

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that updates `totals` on each micro-batch, including open windows."""
        return stream.consume("realtime_lines", self._update)

    def _update(self, lines_df: DataFrame, batch: Batch) -> None:
        on_time_df = _parse_windowed_events(lines_df).where(~_is_late(self.lateness))
        events = with_window_date(
            on_time_df.select("window_start", *EVENT_FIELDS, "record_seq")
        )
        with cached(events):
            self.counted.upsert(events, batch)
            refresh_windows(
                self.totals, self.counted, events, _aggregate_minute_totals, batch
            )


class LateEvents(UpsertTable):
    """Stores the late events excluded by `MinuteTotals`, so the totals can be corrected later."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, path, ["record_seq"])
        self.lateness = allowed_lateness

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that upserts the late events from each micro-batch."""
        return stream.consume("realtime_lines", self._update)

    def _update(self, lines_df: DataFrame, batch: Batch) -> None:
        late_df = _parse_windowed_events(lines_df).where(_is_late(self.lateness))
        delay = elapsed("event_time", "arrived_at").alias("lateness_seconds")
        self.upsert(
            late_df.select("record_seq", "window_start", *EVENT_FIELDS, delay), batch
        )


def compute_corrected_totals(
    totals: MinuteTotals, late_events: LateEvents
) -> DataFrame:
    """Return the totals with late events added, skipping events that were already counted."""
    uncounted_df = get_first_per_key(
        late_events.read(), totals.counted.keys, ["record_seq"]
    ).join(totals.counted.read(), totals.counted.keys, "left_anti")
    late_totals_df = _aggregate_minute_totals(uncounted_df).withColumn(
        "late_count", F.col("event_count")
    )
    return (
        union_all([totals.read(), late_totals_df])
        .groupBy("window_start", "category")
        .agg(
            F.sum("event_count").alias("event_count"),
            sum_money_or_zero("total_amount").alias("total_amount"),
            F.coalesce(F.sum("late_count"), F.lit(0)).alias("late_count"),
        )
    )


def _parse_windowed_events(lines_df: DataFrame) -> DataFrame:
    events = parse_lines(lines_df).where("is_event")
    return events.withColumn("window_start", window_start("event_time", MINUTE))


def _is_late(allowed_lateness: timedelta) -> Column:
    return F.col("arrived_at") > add_duration("event_time", allowed_lateness)


def _aggregate_minute_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("window_start", "category").agg(
        F.count("*").alias("event_count"),
        sum_money_or_zero("amount").alias("total_amount"),
    )
