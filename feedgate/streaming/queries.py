"""Queries that run each streaming job to completion on a landed table and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.cdc.replica import Replica
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import scratch_dir
from feedgate.streaming import realtime, routing
from feedgate.streaming.intake import InboxIntake
from feedgate.streaming.monitoring import AlertCounts, ShardMetrics
from feedgate.streaming.outputs import Quarantine, Receipts, RetryList
from feedgate.streaming.replication import TopicReplica, start_cdc_file_stream
from feedgate.streaming.runner import Stream


def stream_record_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's routing outcome (stored or quarantined) and any error."""
    receipts = Receipts(spark, scratch_dir(spark, "receipts"))
    routing.start_routing(
        _create_envelope_stream(spark, data_dir), receipts
    ).awaitTermination()
    return receipts.read().drop("message_id")


def stream_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each event, as stored by the event handler."""
    sinks = _create_destinations(spark)
    routing.start_event_handler(
        _create_envelope_stream(spark, data_dir), sinks
    ).awaitTermination()
    return sinks.store.read().drop("shard_id", "payload")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record with its error, raw payload and expiry time."""
    quarantine = Quarantine(spark, scratch_dir(spark, "quarantine"))
    routing.start_routing(
        _create_envelope_stream(spark, data_dir), quarantine
    ).awaitTermination()
    columns = ("record_seq", "error", "record_id", "raw_payload", "expires_at")
    return quarantine.entries().select(*columns)


def stream_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the event handler reports as unexpected failures."""
    stream = _create_envelope_stream(spark, data_dir)
    retries = RetryList(spark, scratch_dir(spark, "retries"))
    routing.start_event_handler(
        stream, _create_destinations(spark), retries
    ).awaitTermination()
    return retries.failures()


def stream_queue_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue message's outcome and whether its payload is the current stored version."""
    sinks = _create_destinations(spark)
    receipts = Receipts(spark, scratch_dir(spark, "receipts"))
    routing.start_worker(
        _create_envelope_stream(spark, data_dir), sinks, receipts, "queue"
    ).awaitTermination()
    current_df = sinks.store.read().select(
        "record_seq", F.lit(True).alias("is_current")
    )
    outcomes_df = receipts.read().select(
        "record_seq", "message_id", "outcome", "event_id"
    )
    return outcomes_df.join(current_df, "record_seq", "left").fillna(
        False, "is_current"
    )


def stream_shard_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events stored by the shard processor, with a write count for each."""
    sinks = _create_destinations(spark)
    receipts = Receipts(spark, scratch_dir(spark, "receipts"))
    routing.start_shard_processor(
        _create_envelope_stream(spark, data_dir), sinks, receipts
    ).awaitTermination()
    write_counts_df = (
        receipts.read().groupBy("event_id").agg(F.count("*").alias("write_count"))
    )
    events_df = sinks.store.read().select("event_id", "shard_id", "record_seq", "email")
    return events_df.join(write_counts_df, "event_id")


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts per hour and error."""
    counts = AlertCounts(spark, scratch_dir(spark, "alert_counts"))
    counts.follow(_create_envelope_stream(spark, data_dir)).awaitTermination()
    return counts.read()


def stream_shard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, record and error counts and max sequence per channel and 10-minute window."""
    metrics = ShardMetrics(spark, scratch_dir(spark, "shard_metrics"))
    metrics.follow(_create_envelope_stream(spark, data_dir)).awaitTermination()
    return metrics.read()


def realtime_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised lines of the analytics stream."""
    sink = scratch_dir(spark, "normalised_lines")
    realtime.start_normaliser(
        _create_stream(spark, data_dir, "realtime_lines"), sink
    ).awaitTermination()
    return spark.read.schema(realtime.EMITTED_LINES_SCHEMA).parquet(sink)


def realtime_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with the latest version of each event."""
    index = realtime.SearchIndex(spark, scratch_dir(spark, "search_index"))
    index.follow(_create_stream(spark, data_dir, "realtime_lines")).awaitTermination()
    return index.events.read()


def realtime_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time totals per minute and category."""
    totals = realtime.MinuteTotals(spark, scratch_dir(spark, "minute_totals"))
    totals.follow(_create_stream(spark, data_dir, "realtime_lines")).awaitTermination()
    return totals.read()


def realtime_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving events excluded from the real-time totals."""
    late_events = realtime.LateEvents(spark, scratch_dir(spark, "late_events"))
    late_events.follow(
        _create_stream(spark, data_dir, "realtime_lines")
    ).awaitTermination()
    return late_events.read().select(
        "record_seq",
        "event_id",
        "window_start",
        "category",
        "amount",
        "lateness_seconds",
    )


def realtime_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per minute and category, including late events."""
    totals = realtime.MinuteTotals(spark, scratch_dir(spark, "minute_totals"))
    late_events = realtime.LateEvents(spark, scratch_dir(spark, "late_events"))
    queries = [
        job.follow(_create_stream(spark, data_dir, "realtime_lines"))
        for job in (totals, late_events)
    ]
    for query in queries:
        query.awaitTermination()
    return realtime.compute_corrected_totals(totals, late_events)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per shard and hour, for tuning the allowed lateness."""
    return realtime.estimate_lag_quantiles(load(spark, data_dir, "realtime_lines"))


def cdc_stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CDC files and return the latest change per customer, including deletes."""
    replica = Replica(spark, scratch_dir(spark, "replica"))
    start_cdc_file_stream(
        _create_stream(spark, data_dir, "cdc_rows"), replica
    ).awaitTermination()
    return replica.state.read()


def cdc_topic_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table replica after consuming its CDC topic."""
    replica = TopicReplica(spark, scratch_dir(spark, "topic_replica"))
    replica.follow(_create_stream(spark, data_dir, "cdc_topic")).awaitTermination()
    return replica.read()


def delivery_stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file processed by the intake, with its wait time and validation decision."""
    intake = InboxIntake(spark, scratch_dir(spark, "intake"))
    intake.follow(_create_stream(spark, data_dir, "inbox_objects")).awaitTermination()
    return intake.decisions.read().select(
        "upload_id", "object_name", "ready_at", "wait_seconds", "status", "reason"
    )


def _create_stream(spark: SparkSession, data_dir: str, name: str) -> Stream:
    return Stream(
        spark, landed_path(data_dir, name), checkpoint=scratch_dir(spark, "progress")
    )


def _create_envelope_stream(spark: SparkSession, data_dir: str) -> Stream:
    return _create_stream(spark, data_dir, "stream_records")


def _create_destinations(spark: SparkSession) -> routing.Destinations:
    return routing.Destinations.below(spark, scratch_dir(spark, "routed"))
