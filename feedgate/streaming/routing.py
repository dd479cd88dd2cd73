"""Event consumers that validate envelopes, store valid events and quarantine invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.operators.unions import union_all
from feedgate.runs import run_concurrently
from feedgate.sources.landed import SCHEMAS
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import scratch_dir
from feedgate.storage.tables import Batch
from feedgate.streaming.envelopes import matches_input_mode, validate_envelopes
from feedgate.streaming.outputs import (
    Alerts,
    EventStore,
    Sink,
    Quarantine,
    Receipts,
    RetryList,
)
from feedgate.streaming.runner import (
    BatchHandler,
    Stream,
    cached,
    build_chunked_handler,
    stop_gracefully,
)

WORKER_MAX_RECORDS = 5_000_000


@dataclass(frozen=True)
class Destinations:
    """A consumer's sinks for valid events, quarantined records and their alerts."""

    store: EventStore
    quarantine: Quarantine
    alerts: Alerts

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        store_path: str,
        quarantine_path: str,
        alerts_path: str,
    ) -> "Destinations":
        """Create the sinks from three explicit table paths."""
        return cls(
            EventStore(spark, store_path),
            Quarantine(spark, quarantine_path),
            Alerts(spark, alerts_path),
        )

    @classmethod
    def below(cls, spark: SparkSession, root: str) -> "Destinations":
        """Create the `events`, `quarantine` and `alerts` sinks under `root`."""
        return cls.at(
            spark,
            *(join_path(root, name) for name in ("events", "quarantine", "alerts")),
        )

    def tables(self) -> list[Sink]:
        """Return all three sinks."""
        return [self.store, self.quarantine, self.alerts]


def build_routing_handler(
    sinks: Sequence[Sink],
    receipts: Receipts | None = None,
    input_mode: str | None = None,
    normalise: bool = True,
) -> BatchHandler:
    """Build a handler that validates each batch once and writes it to all sinks.

    `receipts` is written last, so a receipt guarantees that the record's output was persisted.
    `input_mode` restricts the handler to `stream` or `queue` envelopes.
    """
    mode_filter = F.lit(True) if input_mode is None else matches_input_mode(input_mode)

    def route_batch(envelopes: DataFrame, batch: Batch) -> None:
        with cached(
            validate_envelopes(envelopes.where(mode_filter), normalise)
        ) as validated_df:
            writes = (partial(sink.write, validated_df, batch) for sink in sinks)
            run_concurrently(envelopes.sparkSession, *writes)
            if receipts:
                receipts.write(validated_df, batch)

    return route_batch


def start_routing(stream: Stream, *sinks: Sink) -> StreamingQuery:
    """Start a query that routes both stream and queue envelopes to the given sinks."""
    return stream.consume("stream_records", build_routing_handler(sinks))


def start_event_handler(
    stream: Stream, destinations: Destinations, retries: RetryList | None = None
) -> StreamingQuery:
    """Route envelopes to `destinations`, recording unexpected failures in `retries` if given."""
    return start_routing(
        stream, *destinations.tables(), *([retries] if retries else [])
    )


def start_worker(
    stream: Stream,
    destinations: Destinations,
    receipts: Receipts,
    input_mode: str,
    max_records: int = WORKER_MAX_RECORDS,
) -> StreamingQuery:
    """Consume the `queue` or `stream` in chunks of `max_records`, acknowledging after writing."""
    handler = build_routing_handler(destinations.tables(), receipts, input_mode)
    return stream.consume(
        "stream_records", build_chunked_handler(handler, max_records, "record_seq")
    )


def start_shard_processor(
    stream: Stream, destinations: Destinations, receipts: Receipts
) -> StreamingQuery:
    """Consume all shards and store each payload exactly as it was received."""
    handler = build_routing_handler(
        destinations.tables(), receipts, input_mode="stream", normalise=False
    )
    return stream.consume("stream_records", handler)


def run_recovery_drill(stream: Stream, destinations: Destinations) -> DataFrame:
    """Stop the handler after a batch, resume it, replay the whole stream and `reconcile` it."""
    single_batch_stream = replace(stream, interval="1000 days")
    stop_gracefully(start_event_handler(single_batch_stream, destinations))
    start_event_handler(stream, destinations).awaitTermination()
    replay_stream = replace(
        stream, checkpoint=scratch_dir(stream.spark, "replay"), batch_limit=None
    )
    start_event_handler(replay_stream, destinations).awaitTermination()

    reader = stream.spark.read.format(stream.file_format).schema(
        SCHEMAS["stream_records"]
    )
    return reconcile(reader.load(stream.source), destinations)


def reconcile(envelopes: DataFrame, destinations: Destinations) -> DataFrame:
    """Return a single row comparing input counts with the row counts of the three sinks."""
    input_counts = (
        validate_envelopes(envelopes)
        .groupBy("record_seq", F.col("error").isNull().alias("is_valid"))
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("input_rows"),
            F.count("*").alias("distinct_records"),
            F.count_if("is_valid").alias("valid_records"),
        )
    )
    sink_counts = (
        getattr(destinations, table).read().agg(F.count("*").alias(name))
        for table, name in (
            ("store", "store_rows"),
            ("quarantine", "quarantine_rows"),
            ("alerts", "alert_rows"),
        )
    )
    counts = union_all([input_counts, *sink_counts])
    valid_count = F.col("valid_records")
    quarantine_count = F.col("quarantine_rows")
    is_complete = F.col("distinct_records") == valid_count + quarantine_count
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).select(
        *input_counts.columns,
        "store_rows",
        (valid_count - F.col("store_rows")).alias("superseded_records"),
        "quarantine_rows",
        "alert_rows",
        (is_complete & (F.col("alert_rows") == quarantine_count)).alias("reconciles"),
    )
