"""Tests for the correctness and skew handling of the general-purpose operators."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedgate.operators.components import connected_components
from feedgate.operators.dedupe import get_first_per_key, flag_duplicates
from feedgate.operators.history import build_scd2_history
from feedgate.operators.joins import join_rules, lookup
from feedgate.operators.ordered import SLICE, RangeSlices, with_row_number
from feedgate.plans.partner.events import select_accepted_events
from feedgate.plans.partner.schemas import find_event_violations
from tests.model.formats import group_by
from tests.support import assert_rows, get_executed_plan, rows_of


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 6,000 rows, half of them with key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(6000, numPartitions=8).withColumn("key", key)


def test_lookup_uses_skew_join_between_two_aggregations(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup(
        skewed, skewed.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    id_ranges = joined.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
    assert "skew=true" in get_executed_plan(id_ranges)
    assert "skew=true" in get_executed_plan(
        flag_duplicates(skewed, ["key"], F.col("id"))
    )


def test_event_to_delivery_join_splits_skewed_partitions(spark, table, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    events = spark.range(6000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 1)
        .otherwise(F.col("id") % 200)
        .alias("delivery_id"),
        F.col("id").alias("line_number"),
        F.to_json(F.struct("id")).alias("line"),
    )
    violations = find_event_violations(
        table("partner_deliveries"), events, table("field_rules")
    )
    assert "skew=true" in get_executed_plan(violations)


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        get_first_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_flag_duplicates_avoids_shuffling_large_input_with_few_duplicates(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(50_000).withColumn("key", F.greatest("id", F.lit(5)))
    plan = get_executed_plan(
        flag_duplicates(df, ["key"], F.col("id")).where("is_repeat")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_join_rules_broadcasts_small_rule_table(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = join_rules(
        table("partner_deliveries"), table("field_rules"), "schema_version"
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined)


def test_null_keys_are_not_flagged_as_duplicates(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 4), ("a", 3)], "key string, at int"
    )
    expected = [(None, 1, False), (None, 2, False), ("a", 3, False), ("a", 4, True)]
    assert_rows(flag_duplicates(df, ["key"], F.col("at")), expected)


def test_filter_does_not_duplicate_json_parsing(table):
    events = select_accepted_events(
        table("partner_events"), table("partner_customers"), "event_type"
    )
    assert (
        get_executed_plan(events.where("event_type = 'purchase'")).count("parseJson")
        == 1
    )


def test_range_slices_split_skewed_key(skewed, configure):
    configure(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    slices = RangeSlices(skewed, ["key"], ["id"])
    assert max(rows_of(slices.rows.groupBy(SLICE).count(), "count")) < (600,)

    sorted_groups = [
        sorted(rows) for rows in group_by(rows_of(skewed), lambda row: row[1]).values()
    ]
    expected_numbered = [
        (*row, number)
        for rows in sorted_groups
        for number, row in enumerate(rows, start=1)
    ]
    assert_rows(with_row_number(skewed, ["key"], ["id"], "number"), expected_numbered)
    expected_lagged = [
        (*row, rows[i - 1][0] if i else None)
        for rows in sorted_groups
        for i, row in enumerate(rows)
    ]
    assert_rows(slices.with_previous("id", "before").drop(SLICE), expected_lagged)


def test_each_task_processes_at_most_one_slice(skewed, configure):
    configure(
        {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"}
    )
    numbered = with_row_number(skewed, [], ["id"], "result")
    for df in (numbered, RangeSlices(skewed, [], ["id"]).with_previous("id", "result")):
        partition_sizes = df.groupBy(F.spark_partition_id()).agg(
            F.count("result").alias("size")
        )
        assert max(rows_of(partition_sizes, "size")) < (750,)


def test_scd2_history_collapses_unchanged_rows_across_slices(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour) for hour in range(200)
    ]
    states = ["a"] * 60 + [None] * 50 + ["deleted"] * 50 + ["a"] * 39 + ["b"]
    change_log = [
        ("k", ts, state, state == "deleted")
        for ts, state in zip(timestamps, states, strict=True)
    ]
    changes = spark.createDataFrame(
        change_log * 2, ["key", "time", "value", "is_deleted"]
    )
    assert_rows(
        build_scd2_history(changes, ["key"], ["time"], ["value"]),
        [
            ("k", 1, "a", timestamps[0], timestamps[60], False),
            ("k", 2, None, timestamps[60], timestamps[110], False),
            ("k", 3, "a", timestamps[160], timestamps[199], False),
            ("k", 4, "b", timestamps[199], None, True),
        ],
    )


def test_connected_components_span_multiple_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    chain = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(500)]
    star = [("star", f"star{n}") for n in range(400)]
    pairs = [(f"pair{n}a", f"pair{n}b") for n in range(50)]
    edges = random.Random(3).sample(chain + star + pairs, 950)
    labels = connected_components(spark.createDataFrame(edges, ["left", "right"]), 100)

    components = group_by(
        rows_of(labels, "node", "component"), lambda row: row[1]
    ).values()
    expected = [
        {node for edge in subgraph for node in edge} for subgraph in (chain, star)
    ]
    assert {frozenset(node for node, _ in rows) for rows in components} == {
        frozenset(nodes) for nodes in expected + pairs
    }
