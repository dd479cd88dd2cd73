"""Validate and publish scheduled deliveries, holding a whole delivery if it fails release checks.

The release decision is written last. Every run rechecks a delivery until it is marked released,
and all earlier steps are idempotent, so an interrupted run can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.checks import matching_condition_names
from feedgate.operators.joins import lookup
from feedgate.plans.partner.customers import judge_customers
from feedgate.plans.partner.evaluation import assess_deliveries, count_event_results
from feedgate.plans.partner.events import validate_parsed_events, parse_events
from feedgate.plans.partner.publishing import customer_target, event_target, publish
from feedgate.plans.partner.quarantine import write_rejections_from_results
from feedgate.plans.partner.schemas import find_schema_drift
from feedgate.plans.partner.summaries import union_datasets
from feedgate.runs import Run, run_concurrently
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import UpsertTable, Table

_DELIVERY_KEY = ["delivery_id"]
_COUNT_COLUMNS = ("input_records", "accepted_records", "rejected_records")


class DeliveryReleases:
    """Manages release decisions, held records and hold alerts under a publication root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.decisions = UpsertTable(
            spark,
            join_path(root, "release_decisions"),
            _DELIVERY_KEY,
            [F.desc("recorded_at")],
        )
        self.held = Table(spark, join_path(root, "held_deliveries"))
        self.alerts = Table(spark, join_path(root, "hold_alerts"))

    def release(
        self,
        deliveries: DataFrame,
        records: DataFrame,
        lines: DataFrame,
        rules: DataFrame,
        run: Run,
    ) -> None:
        """Check the given deliveries that aren't released yet, and publish those that pass."""
        if self.decisions.exists():
            already_released = self.decisions.read().where(
                F.col("status") == "released"
            )
            deliveries = materialize(
                deliveries.join(already_released, _DELIVERY_KEY, "left_anti"), "pending"
            )
        records, lines = _filter_by_deliveries(
            deliveries, records
        ), _filter_by_deliveries(deliveries, lines)

        customers, parsed, drift = run_concurrently(
            self.spark,
            lambda: materialize(
                judge_customers(records).drop("received"), "judged_customers"
            ),
            lambda: materialize(parse_events(lines), "parsed_events"),
            lambda: find_schema_drift(deliveries, lines, rules),
        )
        events = materialize(
            validate_parsed_events(parsed, customers.where("accepted")), "judged_events"
        )
        assessment = assess_deliveries(
            records, lines, customers, count_event_results(events)
        )
        decisions = materialize(
            _build_release_decisions(deliveries, assessment, drift), "decisions"
        )
        to_release, to_hold = (
            decisions.where(F.col("status") == status)
            for status in ("released", "held")
        )

        def publish_released() -> None:
            # Publish sequentially because both datasets write to the same reconciliation table.
            datasets = (
                (customer_target(), records, customers),
                (event_target(), lines, events),
            )
            for target, raw, validated in datasets:
                publish(
                    target,
                    deliveries,
                    _filter_by_deliveries(to_release, raw),
                    _filter_by_deliveries(to_release, validated),
                    self.root,
                    run,
                )

        alerts = run.stamp(to_hold.select("delivery_id", "partner_id", "hold_reasons"))
        run_concurrently(
            self.spark,
            publish_released,
            lambda: write_rejections_from_results(
                records, lines, customers, events, self.root, run
            ),
            lambda: self.held.replace_where(
                decisions[_DELIVERY_KEY], _build_held_records(to_hold, records, lines)
            ),
            lambda: self.alerts.append_unseen(alerts, _DELIVERY_KEY),
        )
        self.decisions.upsert(run.stamp(decisions))

    def report(self) -> DataFrame:
        """Return each delivery's decision and its current row counts in the published tables."""
        report = self.decisions.read()
        for target in (customer_target(), event_target()):
            by_delivery = (
                target.published(self.spark, self.root).read().groupBy(_DELIVERY_KEY)
            )
            current_counts = by_delivery.agg(
                F.count("*").alias(f"current_{target.dataset}")
            )
            report = report.join(current_counts, _DELIVERY_KEY, "left")
        current_counts = ["current_customers", "current_events"]
        return report.fillna(0, current_counts).select(
            "delivery_id",
            "arrived_at",
            "status",
            "hold_reasons",
            *_COUNT_COLUMNS,
            *current_counts,
            "run_id",
        )


def _filter_by_deliveries(deliveries: DataFrame, df: DataFrame) -> DataFrame:
    return lookup(df, deliveries.select(_DELIVERY_KEY), _DELIVERY_KEY, "left_semi")


def _build_release_decisions(
    deliveries: DataFrame, assessment: DataFrame, drift: DataFrame
) -> DataFrame:
    """Mark each delivery as released or held, with its hold reasons.

    A reconciliation failure also holds a delivery, though no input should cause one.
    """
    absent_members = F.sort_array(F.collect_set("member_name")).alias("absent_members")
    breaking_drift = drift.where("breaking").groupBy(_DELIVERY_KEY).agg(absent_members)
    hold_reasons = matching_condition_names(
        {
            "not_arrived": F.col("arrived_at").isNull(),
            "breaking_schema": F.col("absent_members").isNotNull(),
            "nothing_usable": F.coalesce("recommendation", F.lit("stop")) == "stop",
            "not_reconciled": ~F.col("balanced"),
        }
    )
    return (
        deliveries.join(assessment, _DELIVERY_KEY, "left")
        .join(breaking_drift, _DELIVERY_KEY, "left")
        .select(
            "delivery_id",
            "partner_id",
            "arrived_at",
            F.when(F.size(hold_reasons) > 0, "held")
            .otherwise("released")
            .alias("status"),
            hold_reasons.alias("hold_reasons"),
            (F.col("customer_records") + F.col("event_lines")).alias("input_records"),
            (F.col("accepted_customers") + F.col("accepted_events")).alias(
                "accepted_records"
            ),
            (F.col("rejected_customers") + F.col("rejected_events")).alias(
                "rejected_records"
            ),
            "absent_members",
            "balanced",
            "recommendation",
        )
        .fillna(0, list(_COUNT_COLUMNS))
    )


def _build_held_records(
    held_deliveries: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return all records from the held deliveries with their hold reasons."""
    customers = records.withColumn("line", F.to_json(F.struct(*CUSTOMER_FIELDS)))
    raw_records = union_datasets(customers, lines, "delivery_id", "line_number", "line")
    return lookup(
        raw_records,
        held_deliveries.select("delivery_id", "hold_reasons"),
        _DELIVERY_KEY,
        "inner",
    )
