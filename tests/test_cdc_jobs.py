"""Tests for CDC replicas and incremental extracts across multiple runs."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import functions as F

from feedgate.plans.cdc.changes import CUSTOMERS, select_changes
from feedgate.plans.cdc.downstream import DailyExtracts, build_history
from feedgate.plans.cdc.queries import SNAPSHOT_TAKEN_AT
from feedgate.plans.cdc.replica import STATUSES, Replica, load_replica, validate_replica
from feedgate.plans.cdc.topic import Topic, decode_messages
from feedgate.sources.landed import load
from feedgate.storage.tables import Table
from tests.model import changes as model
from tests.support import assert_rows, crash_before_commit, rows_of


def test_rerun_is_idempotent_for_replica_and_review_table(spark, awkward, out):
    for _ in range(2):
        replica_df = load_replica(spark, awkward.path("cdc_rows"), out)
    assert_rows(replica_df, model.cdc_replica_load(awkward))
    unknown_op_seqs = {
        (row.change_seq,)
        for row in awkward.cdc_rows
        if row.op in ("X", "u", "")
        and (row.schema_name, row.table_name) == ("public", "customers")
    }
    assert unknown_op_seqs
    assert_rows(Replica(spark, out).review.read().select("change_seq"), unknown_op_seqs)


def test_table_and_key_are_configurable(spark, table, awkward, out):
    swapped_name = F.when(F.col("table_name") == "customers", "people").otherwise(
        "customers"
    )
    feed_df = table("cdc_rows").withColumn("table_name", swapped_name)
    replica = Replica(spark, out, replace(CUSTOMERS, table_name="people", keys=("id",)))
    replica.apply(feed_df.withColumnRenamed("customer_id", "id"))
    assert_rows(replica.read(), model.cdc_replica_load(awkward))


def test_topic_key_and_operation_codes_are_configurable(spark):
    payload = '{"op": "put", "after": {"sku": "s1"}, "source": {"lsn": 4}}'
    columns = ["topic", "topic_partition", "topic_offset", "message_value"]
    messages_df = spark.createDataFrame([("stock", 0, 1, payload)], columns)
    decoded_df = decode_messages(
        messages_df, Topic("stock", "sku", operation_kinds={"put": "insert"})
    )
    assert_rows(decoded_df, [(0, 1, "insert", "s1", 4, None)])


def test_history_is_unchanged_when_customers_span_partitions(table, awkward, configure):
    configure(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    changes_df = select_changes(table("cdc_rows"), CUSTOMERS)
    assert_rows(
        build_history(changes_df, CUSTOMERS, ["email"]),
        model.cdc_customer_history(awkward),
    )


def test_extracts_resume_from_watermark_without_older_changes(
    spark, table, awkward, out
):
    changes_df = select_changes(table("cdc_rows"), CUSTOMERS)
    daily = DailyExtracts(spark, out)
    daily.advance(changes_df, CUSTOMERS, through=date(2025, 4, 14))
    published_folders = set(daily.extracts.live_folders())
    recent_df = changes_df.where(F.col("dms_timestamp") >= F.lit(SNAPSHOT_TAKEN_AT))
    with crash_before_commit("watermarks"):
        daily.advance(recent_df, CUSTOMERS)
    assert daily.watermark() == date(2025, 4, 14)
    daily.advance(recent_df, CUSTOMERS)

    assert_rows(daily.extracts.read(), model.cdc_incremental_extract(awkward))
    assert published_folders < set(daily.extracts.live_folders())
    open_day = daily.watermark() + timedelta(days=1)
    assert (open_day,) == max(rows_of(daily.extracts.read(), "extract_date"))


def test_midday_feed_cutoff_loses_no_changes(spark, sample, out):
    changes_df = select_changes(load(spark, sample.folder, "cdc_rows"), CUSTOMERS)
    daily = DailyExtracts(spark, out)
    cutoff = SNAPSHOT_TAKEN_AT + timedelta(hours=12)
    daily.advance(changes_df.where(F.col("dms_timestamp") < F.lit(cutoff)), CUSTOMERS)
    daily.advance(changes_df, CUSTOMERS)

    assert_rows(daily.extracts.read(), model.cdc_incremental_extract(sample))
    latest_by_key = {row[1]: row for row in sorted(rows_of(daily.extracts.read()))}
    replica_rows = {
        (key, *row[3:5]) for key, row in latest_by_key.items() if row[2] != "delete"
    }
    assert replica_rows == {tuple(row[:3]) for row in model.cdc_replica_load(sample)}


def test_validation_writes_summary_counts(spark, table, awkward, out):
    validate_replica(
        table("cdc_rows"), table("source_snapshot"), SNAPSHOT_TAKEN_AT, out
    )
    status_counts = Counter(row[1] for row in model.cdc_replica_validation(awkward))
    row_counts = (
        len(awkward.source_snapshot),
        status_counts.total() - status_counts["missing_in_replica"],
    )
    summary_df = Table(spark, f"{out}/summary").read().drop("run_id", "recorded_at")
    assert_rows(
        summary_df, [(*row_counts, *(status_counts[status] for status in STATUSES))]
    )
