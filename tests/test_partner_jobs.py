"""Tests for partner job output, including incremental runs, idempotency and crash recovery."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from feedgate.plans.partner import activity, monitoring, publishing, quarantine, queries
from feedgate.plans.partner.customers import judge_customers
from feedgate.plans.partner.release import DeliveryReleases
from feedgate.runs import Run
from feedgate.storage.tables import Batch, Table
from tests.model import publishing as model
from tests.model import reports
from tests.model.formats import group_by
from tests.support import assert_rows, crash_before_commit, rows_of


def select_published_columns(customers):
    return customers.select("customer_id", *publishing.customer_target().values)


def test_publish_customers_handles_out_of_order_deliveries_and_crashes(
    spark, table, awkward, out
):
    deliveries = table("partner_deliveries")
    customers = table("partner_customers")
    publishing.publish_customers(
        deliveries, customers.where("delivery_id > 2"), out, Run()
    )
    with crash_before_commit("validated_customers"):
        publishing.publish_customers(deliveries, customers, out, Run())
    result = publishing.publish_customers(
        deliveries, customers.where("delivery_id < 4"), out, Run()
    )

    expected = [row[:9] for row in model.publish_validated_customers(awkward)]
    assert_rows(select_published_columns(result), expected)


def test_purchases_incompatible_with_target_schema_are_held(spark, table, awkward, out):
    table_names = ("partner_deliveries", "partner_customers", "partner_events")
    publishing.publish_events(*map(table, table_names), out, Run())
    expected_count = sum(
        row[-1] for row in model.publish_outcome_counts(awkward) if row[1] == "events"
    )
    assert (
        publishing.event_target().held(spark, out).read().count() == expected_count > 0
    )


def test_delivery_with_row_count_mismatch_is_not_published(table, out, monkeypatch):
    def validate_and_drop_record(customers):
        return judge_customers(customers).where(
            "not (delivery_id = 2 and line_number = 5)"
        )

    monkeypatch.setattr(publishing, "judge_customers", validate_and_drop_record)
    customers = table("partner_customers").where("delivery_id in (1, 2)")
    result = publishing.publish_customers(
        table("partner_deliveries"), customers, out, Run()
    )
    assert set(rows_of(result, "delivery_id")) == {(1,)}


@pytest.mark.parametrize(
    "runs",
    [["true"], ["true", "true"], ["delivery_id % 2 = 0", "delivery_id % 2 != 0"]],
)
def test_rollback_matches_publishing_without_withdrawn_deliveries(
    spark, table, out, runs
):
    deliveries = table("partner_deliveries")
    customers = table("partner_customers")
    expected = publishing.publish_customers(
        deliveries, customers.where("delivery_id < 3"), f"{out}2", Run()
    )
    for predicate in runs:
        publishing.publish_customers(deliveries, customers.where(predicate), out, Run())
    published = publishing.customer_target().published(spark, out)
    withdrawn_ids = spark.range(3, 20).toDF("delivery_id")
    changed_count = publishing.roll_back_customers(
        withdrawn_ids, out, "bad export", Run()
    ).count()
    assert_rows(
        select_published_columns(published.read()),
        rows_of(select_published_columns(expected)),
    )

    assert (
        changed_count
        > 0
        == publishing.roll_back_customers(withdrawn_ids, out, "again", Run()).count()
    )
    assert_rows(
        select_published_columns(published.read()),
        rows_of(select_published_columns(expected)),
    )
    rollback_log = Table(spark, f"{out}/customer_rollbacks").read()
    assert rows_of(rollback_log, "reason") == [("bad export",)] * changed_count
    republished = publishing.publish_customers(
        deliveries, customers.where("delivery_id > 2"), out, Run()
    )
    assert_rows(
        select_published_columns(republished),
        rows_of(select_published_columns(expected)),
    )


def test_incremental_release_recovers_after_crash(spark, table, awkward, out):
    deliveries = table("partner_deliveries")
    releases = DeliveryReleases(spark, out)
    other_inputs = [
        table(name) for name in ("partner_customers", "partner_events", "field_rules")
    ]
    releases.release(deliveries.where("delivery_id > 2"), *other_inputs, Run())
    with crash_before_commit("validated_events"):
        releases.release(deliveries, *other_inputs, Run())
    releases.release(deliveries, *other_inputs, Run())

    expected = list(model.partner_delivery_release(awkward))
    assert_rows(releases.report(), expected)
    held_deliveries = [row for row in expected if row[2] == "held"]
    alerts = releases.alerts.read().select("delivery_id", "hold_reasons")
    assert_rows(alerts, [(row[0], row[3]) for row in held_deliveries])
    assert releases.held.read().count() == sum(row[4] for row in held_deliveries) > 0
    assert Table(spark, f"{out}/rejected_records").read().count() == sum(
        row[6] for row in expected
    )


def test_rerun_overwrites_rejections_only_for_resent_delivery(table, out):
    customers = table("partner_customers")
    events = table("partner_events")
    rerun = Run()
    before = quarantine.write_rejections(customers, events, out, Run())
    resent_inputs = (
        df.where("delivery_id = 1 and line_number < 9") for df in (customers, events)
    )
    after = quarantine.write_rejections(*resent_inputs, out, rerun)

    assert_rows(
        after.where("delivery_id != 1"), rows_of(before.where("delivery_id != 1"))
    )
    assert set(rows_of(after.where("delivery_id = 1"), "ingestion_run_id")) == {
        (rerun.id,)
    }


def test_masking_follows_field_classification(spark, table, out):
    rules = spark.createDataFrame(
        [("email", "internal")], ["field_name", "classification"]
    )
    masked = quarantine.quarantine_customers(
        table("partner_customers"), rules, out, f"{out}2"
    )
    assert set(rows_of(masked, "customer_id")) == {("***",), (None,)}
    assert ("***",) not in rows_of(masked, "email")
    assert ("***",) not in rows_of(Table(spark, out).read(), "customer_id")


def test_reprocess_customers_is_idempotent(spark, table, out):
    rule_rows = [("status", [("enabled", "ACTIVE")])]
    rules = spark.createDataFrame(
        rule_rows, table("field_rules").select("field_name", "value_map").schema
    )
    customers = table("partner_customers").withColumn("status", F.lit(" Enabled"))
    first_replay = quarantine.reprocess_customers(customers, rules, out, "first")
    recovered_count = first_replay.where("recovered").count()
    quarantine.reprocess_customers(customers, rules, out, "second")

    stored = Table(spark, f"{out}/recovered_customers").read()
    assert (
        recovered_count
        and rows_of(stored, "status", "replay_id")
        == [("active", "first")] * recovered_count
    )
    rejected = Table(spark, f"{out}/rejected_customers").read()
    assert_rows(rejected.select(*customers.columns), rows_of(customers))


def test_released_orphan_events_are_removed_from_quarantine(spark, table, awkward, out):
    inputs = [
        table(name)
        for name in ("partner_deliveries", "partner_customers", "partner_events")
    ]
    for days in (-99, 14):
        quarantine.recheck_orphans(*inputs, timedelta(days=days), out)
    expected = Counter(row[4] for row in model.orphan_event_recheck(awkward))
    for status in ("released", "unmatched"):
        assert (
            Table(spark, f"{out}/{status}_events").read().count()
            == expected[status]
            > 0
        )


def test_thresholds_are_configurable_and_results_are_stored_per_run(spark, table, out):
    inputs = table("partner_customers"), table("partner_events")
    lenient = monitoring.Thresholds(duplicate_key=Decimal(100))
    for thresholds, expected in (
        (monitoring.Thresholds(), {True, False}),
        (lenient, {True}),
    ):
        result = monitoring.check_thresholds(*inputs, thresholds, out, Run())
        duplicate_checks = result.where("measure = 'duplicate_key'").collect()
        assert {row.passed for row in duplicate_checks} == expected
    assert len(set(rows_of(Table(spark, out).read(), "run_id"))) == 2


def test_run_metrics_preserve_previous_runs(spark, table, out):
    inputs = [
        table(name)
        for name in ("partner_deliveries", "partner_customers", "partner_events")
    ]
    runs = Run(), Run()
    row_counts = {
        (run.id,): monitoring.record_run_metrics(*inputs, out, run).count()
        for run in runs
    }
    assert Counter(rows_of(Table(spark, out).read(), "run_id")) == row_counts


def test_late_delivery_alerts_are_idempotent(spark, table, out):
    for _ in range(2):
        now = datetime(2025, 5, 20, tzinfo=UTC)
        freshness = monitoring.check_freshness(table("partner_deliveries"), now, out)
    assert Table(spark, out).read().count() == freshness.where("alert").count() > 0


def test_daily_sketches_merge_across_runs(table, awkward, out):
    customers = table("partner_customers")
    events = table("partner_events")
    for batch_id, predicate in (
        (0, "delivery_id < 2"),
        (1, "delivery_id >= 2"),
        (1, "delivery_id >= 2"),
    ):
        sketches = activity.merge_daily_sketches(
            customers, events.where(predicate), out, Batch("w", batch_id)
        )
    assert_rows(
        activity.estimate_active_customers(sketches),
        reports.approx_active_customers(awkward),
    )


def test_volume_baselines_outperform_partner_median_on_held_out_deliveries(
    spark, sample
):
    line_counts = Counter(line.delivery_id for line in sample.partner_events)
    arrived_deliveries = [row for row in sample.partner_deliveries if row.arrived_at]
    training_set = [
        row for row in arrived_deliveries if row.due_at < queries.VOLUME_TRAINING_ENDS
    ]
    by_partner = group_by(training_set, lambda row: row.partner_id)

    errors, naive_errors = [], []
    for row in queries.delivery_volume_baseline(spark, sample.folder).collect():
        naive_estimate = median(
            line_counts[delivery.delivery_id]
            for delivery in by_partner[row.partner_id] or training_set
        )
        errors.append(abs(math.log((row.actual_lines + 1) / (row.expected_lines + 1))))
        naive_errors.append(
            abs(math.log((row.actual_lines + 1) / (naive_estimate + 1)))
        )
        assert row.warning == (errors[-1] > math.log(3))
    assert mean(errors) < mean(naive_errors)
