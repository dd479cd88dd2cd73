"""Tests that micro-batch results match single-batch results, even after a mid-batch crash."""

import base64
import json
import os
import signal
import time
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from threading import Thread
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from feedgate import cli
from feedgate.plans.cdc.replica import Replica
from feedgate.storage.tables import Batch
from feedgate.streaming import realtime, routing
from feedgate.streaming.intake import InboxIntake
from feedgate.streaming.monitoring import AlertCounts, ShardMetrics
from feedgate.streaming.outputs import Receipts, RetryList
from feedgate.streaming.replication import TopicReplica, start_cdc_file_stream
from feedgate.streaming.runner import Stream, build_chunked_handler
from tests.awkward import write_table
from tests.model import changes, inbox, streams
from tests.model.formats import as_json
from tests.support import assert_rows, crash_before_commit, rows_of
from tests.test_inbox_jobs import VALID_CSV, MARCH, write_upload


class SegmentedFileSource:
    """A streaming file source that receives an edge-case test table in three segments."""

    def __init__(self, spark, tables, folder):
        self.tables = tables
        self.folder = folder / "source.parquet"
        self.folder.mkdir()
        self.stream = Stream(
            spark, str(self.folder), str(folder / "progress"), batch_limit=1
        )

    def deliver(self, name, segments, sort_by=None):
        table = (
            self.tables.arrow(name).sort_by(sort_by)
            if sort_by
            else self.tables.arrow(name)
        )
        segment_size = table.num_rows // 3 + 1
        for i in segments:
            pq.write_table(
                table.slice(i * segment_size, segment_size),
                self.folder / f"segment-{i}",
            )
            os.utime(self.folder / f"segment-{i}", (i + 1, i + 1))

    def run_with_crash(self, name, start_query, failing_table, sort_by=None):
        """Process one segment, crash committing the second to a table, then restart and finish."""
        self.deliver(name, [0], sort_by)
        start_query(self.stream).awaitTermination()
        self.deliver(name, [1, 2], sort_by)
        with crash_before_commit(failing_table):
            start_query(self.stream).awaitTermination()
        start_query(self.stream).awaitTermination()


@pytest.fixture
def feed(spark, awkward, tmp_path):
    return SegmentedFileSource(spark, awkward, tmp_path)


def test_event_handler_recovers_from_crash(spark, feed, awkward, out):
    sinks = routing.Destinations.below(spark, out)
    retries = RetryList(spark, f"{out}/retries")
    feed.run_with_crash(
        "stream_records",
        lambda s: routing.start_event_handler(s, sinks, retries),
        "alerts",
    )
    events_df = sinks.store.read().drop("shard_id", "payload")
    assert_rows(events_df, streams.stream_event_store(awkward))
    expected_errors = [row[:2] for row in streams.stream_quarantine(awkward)]
    assert_rows(sinks.quarantine.read().select("record_seq", "error"), expected_errors)
    assert_rows(sinks.alerts.read().select("record_seq", "error"), expected_errors)
    failures = list(streams.stream_retry_list(awkward))
    assert_rows(retries.failures(), failures)
    assert_rows(
        retries.due(max_deliveries=2),
        [row for row in failures if row[2:] == ("retry", 1)],
    )

    input_by_seq = {record.record_seq: record for record in streams.records(awkward)}
    for seq, payload in rows_of(sinks.store.read(), "record_seq", "payload"):
        assert as_json(payload) == input_by_seq[seq].payload | {
            "email": input_by_seq[seq].email
        }


def test_worker_acknowledges_only_committed_records(spark, feed, awkward, out):
    sinks = routing.Destinations.below(spark, out)
    receipts = Receipts(spark, f"{out}/receipts")
    feed.deliver("stream_records", range(3))
    stream = replace(feed.stream, batch_limit=None)
    with crash_before_commit("events"):
        routing.start_worker(stream, sinks, receipts, "queue", 200).awaitTermination()
    assert not receipts.exists()

    routing.start_worker(stream, sinks, receipts, "queue", 200).awaitTermination()
    expected = list(streams.stream_queue_worker(awkward))
    assert_rows(receipts.read().drop("error", "email"), [row[:4] for row in expected])
    assert_rows(
        sinks.store.read().select("record_seq"), [row[:1] for row in expected if row[4]]
    )
    with pytest.raises(ValueError, match="stream or queue"):
        routing.start_worker(stream, sinks, receipts, "carrier pigeon")


def test_worker_respects_max_records_and_cleans_up_scratch(
    spark, feed, out, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path / "shared")})
    feed.deliver("stream_records", [0])
    row_count = spark.read.parquet(feed.stream.source).count()
    args = ["--source", feed.stream.source, "--checkpoint", feed.stream.checkpoint]
    cli.main(
        ["worker", *args, "--output", out, "--max-records", str(row_count // 3 + 1)]
    )
    assert len(Receipts(spark, f"{out}/receipts").live_folders()) == 3
    assert [list(subdir.iterdir()) for subdir in (tmp_path / "shared").iterdir()] == [
        []
    ]


def test_chunks_are_bounded_and_ordered(spark):
    chunks = []
    handler = build_chunked_handler(
        lambda df, _: chunks.append(sorted(rows_of(df))), 2, "id"
    )
    handler(
        spark.createDataFrame([(9,), (1,), (4,), (4,), (7,)], "id int"), Batch("w", 0)
    )
    assert chunks == [[(1,), (4,)], [(4,), (7,)], [(9,)]]


def test_shard_processor_stores_json_payload_unchanged(spark, tmp_path, out):
    # The email address is synthetic.
    payload = '{ "event_id": "e1", "email": " A@B.Example", "amount": 1.50 }'
    encoded_payload = base64.b64encode(payload.encode()).decode()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.json").write_text(
        json.dumps({"record_seq": 1, "kinesis": {"data": encoded_payload}})
    )
    source_args = ["--source", f"{tmp_path}/in", "--file-format", "json"]
    cli.main(
        [
            "shard-processor",
            *source_args,
            "--checkpoint",
            f"{tmp_path}/at",
            "--output",
            out,
        ]
    )
    assert rows_of(routing.Destinations.below(spark, out).store.read(), "payload") == [
        (payload,)
    ]


def test_job_with_trigger_interval_stops_gracefully_on_sigterm(
    spark, feed, awkward, out
):
    def send_sigterm_after_first_batch():
        while not spark.streams.active or not spark.streams.active[0].lastProgress:
            time.sleep(0.05)
        signal.raise_signal(signal.SIGTERM)

    feed.deliver("realtime_lines", range(3))
    args = [
        "--source",
        feed.stream.source,
        "--checkpoint",
        feed.stream.checkpoint,
        "--sink",
        out,
    ]
    Thread(target=send_sigterm_after_first_batch, daemon=True).start()
    cli.main(["normalise", *args, "--batch-limit", "1", "--interval", "1000 days"])
    assert 0 < spark.read.parquet(out).count() < len(awkward.realtime_lines)
    cli.main(["normalise", *args])
    assert_rows(spark.read.parquet(out), streams.realtime_normalize(awkward))


def test_counts_reconcile_after_stop_and_full_replay(spark, feed, awkward, out):
    feed.deliver("stream_records", range(3))
    counts_df = routing.run_recovery_drill(
        feed.stream, routing.Destinations.below(spark, out)
    )
    assert_rows(counts_df, streams.stream_replay_reconciliation(awkward))


def test_alert_counts_recover_from_crash(spark, feed, awkward, out):
    counts = AlertCounts(spark, f"{out}/counts")
    feed.run_with_crash("stream_records", counts.follow, "counts")
    assert_rows(counts.read(), streams.stream_alert_counts(awkward))


def test_shard_metrics_recover_from_crash(spark, feed, awkward, out):
    metrics = ShardMetrics(spark, out)
    feed.run_with_crash("stream_records", metrics.follow, "windows")
    assert_rows(metrics.read(), streams.stream_shard_metrics(awkward))
    sizes = dict(rows_of(metrics.batches.read(), "batch_number", "input_rows"))
    assert sizes.keys() == {0, 1, 2} and sum(sizes.values()) == len(
        awkward.stream_records
    )


def test_normaliser_resumes_from_checkpoint(spark, feed, awkward, out):
    for segments in ([0], [1, 2], []):
        feed.deliver("realtime_lines", segments)
        realtime.start_normaliser(feed.stream, out).awaitTermination()
    assert_rows(spark.read.parquet(out), streams.realtime_normalize(awkward))


def test_search_index_recovers_from_crash(spark, feed, awkward, out):
    index = realtime.SearchIndex(spark, out)
    feed.run_with_crash("realtime_lines", index.follow, "quarantine")
    assert_rows(index.events.read(), streams.realtime_search_index(awkward))
    event_count = sum(row[2] for row in streams.approx_lag_quantiles(awkward))
    record_seqs = {row.record_seq for row in awkward.realtime_lines}
    assert index.quarantine.read().count() == len(record_seqs) - event_count


def test_minute_totals_recover_from_crash(spark, feed, awkward, out):
    totals = realtime.MinuteTotals(spark, out)
    feed.run_with_crash(
        "realtime_lines", totals.follow, "totals", [("record_seq", "descending")]
    )
    assert_rows(totals.read(), streams.realtime_minute_totals(awkward))


def test_late_event_rereads_only_its_date_partition(spark, feed, out):
    def ingest_events(name, *days):
        event_times = [datetime(2025, 4, day, tzinfo=UTC) for day in days]
        events = (
            json.dumps({"event_id": name, "event_time": str(ts)}) for ts in event_times
        )
        rows = [
            (len(name), ts, "s0", line)
            for ts, line in zip(event_times, events, strict=True)
        ]
        write_table(feed.folder / name, "realtime_lines", rows)
        totals.follow(feed.stream).awaitTermination()

    totals = realtime.MinuteTotals(spark, out)
    ingest_events("first", 1, 2, 3, 4)
    totals.counted.read = Mock(wraps=totals.counted.read)
    ingest_events("second", 1, 5)
    (days,) = totals.counted.read.call_args.args
    partitions = {
        Path(file).parent.name[-10:] for file in totals.counted.read(days).inputFiles()
    }
    assert partitions == {str(date(2025, 4, 1)), str(date(2025, 4, 5))}
    assert sorted(rows_of(totals.read(), "event_count")) == [(1,)] * 4 + [(2,)]


def test_cdc_file_stream_recovers_from_crash(spark, feed, awkward, out):
    replica = Replica(spark, out)
    feed.run_with_crash(
        "cdc_rows", lambda stream: start_cdc_file_stream(stream, replica), "review"
    )
    assert_rows(replica.state.read(), changes.cdc_stream_apply(awkward))


def test_cdc_topic_replica_recovers_from_crash(spark, feed, awkward, out):
    replica = TopicReplica(spark, out)
    feed.run_with_crash("cdc_topic", replica.follow, "state")
    assert_rows(replica.read(), changes.cdc_topic_replica(awkward))
    invalid = [
        row[:2] for row in changes.cdc_topic_decode(awkward) if row[2] == "invalid"
    ]
    assert_rows(
        replica.quarantine.read().select("topic_partition", "topic_offset"), invalid
    )


def test_upload_is_validated_when_empty_completion_marker_arrives(spark, tmp_path, out):
    source = write_upload(tmp_path / "in", 1, MARCH, VALID_CSV, sidecars=[".sha256"])
    decisions = InboxIntake(spark, out).decisions

    def run_intake():
        cli.main(
            [
                "watch-inbox",
                "--source",
                source,
                "--checkpoint",
                f"{out}/at",
                "--output",
                out,
            ]
        )
        return rows_of(decisions.read(), "upload_id", "status")

    assert run_intake() == []
    Path(source, "partner_id=1/upload_id=1", f"{MARCH}.complete").touch()
    assert run_intake() == [(1, "validated")]
    commit_dirs = decisions.live_folders()
    assert (
        run_intake() == [(1, "validated")] and decisions.live_folders() == commit_dirs
    )


def test_files_wait_for_sidecars_across_batches(spark, feed, awkward, out):
    intake = InboxIntake(spark, out)
    feed.run_with_crash("inbox_objects", intake.follow, "waiting")
    columns = (
        "upload_id",
        "object_name",
        "ready_at",
        "wait_seconds",
        "status",
        "reason",
    )
    expected = list(inbox.delivery_stream_intake(awkward))
    assert_rows(intake.decisions.read().select(*columns), expected)
    assert intake.waiting.read().count() == len(awkward.inbox_objects) - 3 * len(
        expected
    )
