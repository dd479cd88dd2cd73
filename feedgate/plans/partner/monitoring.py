"""Pipeline monitoring: acceptance thresholds, run metrics, freshness and partner scorecards."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import has_error_code
from feedgate.functions.numbers import percent
from feedgate.functions.times import elapsed
from feedgate.operators.unions import union_all
from feedgate.plans.partner.customers import select_accepted_customers, judge_customers
from feedgate.plans.partner.evaluation import build_recommendation
from feedgate.plans.partner.events import validate_events, parse_events
from feedgate.plans.partner.summaries import CODE_CATALOGUE, union_datasets
from feedgate.runs import Run
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import Table

# Measure -> the error codes that count against it.
DEFECT_CODES = {
    "missing_key": ("MISSING_CUSTOMER_ID", "MISSING_EVENT_ID"),
    "duplicate_key": ("DUPLICATE_CUSTOMER_ID", "DUPLICATE_EVENT_ID"),
    "malformed": ("MALFORMED_JSON", "EVENT_NOT_AN_OBJECT"),
    "invalid_timestamp": ("INVALID_SIGNUP_TIMESTAMP", "INVALID_EVENT_TIMESTAMP"),
}


@dataclass(frozen=True)
class Thresholds:
    """Onboarding thresholds in percent: a maximum per defect and a minimum for `customer_match`."""

    missing_key: Decimal = Decimal(0)
    duplicate_key: Decimal = Decimal(0)
    malformed: Decimal = Decimal(0)
    invalid_timestamp: Decimal = Decimal(0)
    reconciliation_difference: Decimal = Decimal(0)
    customer_match: Decimal = Decimal("99.9")


def count_validation_results(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate both datasets and count records per delivery and distinct validation result.

    The aggregate is far smaller than the input, so any number of measures can be derived cheaply.
    """
    events = validate_events(lines, records).select(
        "delivery_id",
        "error_codes",
        "event_timestamp",
        F.col("customer_id").isNotNull().alias("names_customer"),
    )
    return (
        union_datasets(
            judge_customers(records).select("delivery_id", "error_codes"), events
        )
        .groupBy("delivery_id", "dataset", "error_codes", "names_customer")
        .agg(
            F.count("*").alias("records"),
            F.max("event_timestamp").alias("latest_event"),
        )
        .withColumn("accepted", F.size("error_codes") == 0)
    )


def check_thresholds(
    records: DataFrame,
    lines: DataFrame,
    thresholds: Thresholds,
    audit_path: str,
    run: Run,
) -> DataFrame:
    """Check each delivery against the thresholds, append to the audit table and return the rows."""
    input_counts = (
        union_datasets(records, lines, "delivery_id").groupBy("delivery_id").count()
    )
    total = F.coalesce(F.sum("count"), F.lit(0))
    defects = {name: _count_defects(name) for name in DEFECT_CODES}
    defects["reconciliation_difference"] = F.abs(
        total - _count_records(F.col("accepted").isNotNull())
    )
    references = _count_records(F.col("names_customer"))
    matches = references - _count_records(has_error_code("ORPHAN_CUSTOMER_ID"))

    measures = {
        name: (
            hit_count,
            total,
            hit_count * 100 <= total * F.lit(getattr(thresholds, name)),
        )
        for name, hit_count in defects.items()
    }
    match_ok = (references > 0) & (
        matches * 100 >= references * F.lit(thresholds.customer_match)
    )
    measures["customer_match"] = (matches, references, match_ok)
    results = (
        union_all([input_counts, count_validation_results(records, lines)])
        .groupBy("delivery_id")
        .agg(_build_measure_rows(measures).alias("measures"))
        .select("delivery_id", F.inline("measures"))
    )
    saved = Table(records.sparkSession, audit_path).append(run.stamp(results))
    return saved.select(*results.columns)


def record_run_metrics(
    deliveries: DataFrame,
    records: DataFrame,
    lines: DataFrame,
    metrics_path: str,
    run: Run,
) -> DataFrame:
    """Process the deliveries, append their metrics under the run's id and return the new rows."""
    start_time = time.monotonic()
    accepted = F.col("accepted")
    total = F.sum("records")
    counts = (
        count_validation_results(records, lines)
        .groupBy("delivery_id")
        .agg(
            total.alias("input_records"),
            _count_records(accepted).alias("output_records"),
            _count_records(~accepted).alias("rejected_records"),
            percent(_count_defects("duplicate_key"), total).alias("duplicate_percent"),
            percent(_count_defects("missing_key"), total).alias("null_key_percent"),
            F.max(F.when(accepted, F.col("latest_event"))).alias("latest_event"),
        )
    )
    metrics = (
        counts.join(
            deliveries.select("delivery_id", "arrived_at"), "delivery_id", "left"
        )
        .withColumn("freshness_seconds", elapsed("latest_event", "arrived_at"))
        .drop("latest_event", "arrived_at")
    )
    materialized = materialize(metrics, "run_metrics")
    duration = time.monotonic() - start_time
    run_metrics = run.stamp(materialized).withColumn(
        "duration_seconds", F.lit(duration)
    )
    return (
        Table(records.sparkSession, metrics_path)
        .append(run_metrics)
        .drop("recorded_at")
    )


def check_freshness(
    deliveries: DataFrame, as_of: datetime, alerts_path: str
) -> DataFrame:
    """Return each delivery's SLA status, recording one alert per late or missing status."""
    now, due = F.lit(as_of), F.col("due_at")
    arrival = F.when(F.col("arrived_at") <= now, F.col("arrived_at"))
    status = (
        F.when(arrival <= due, "on_time")
        .when(arrival > due, "late")
        .when(due < now, "missing")
        .otherwise("pending")
    )
    should_alert = status.isin("late", "missing")
    lateness = F.when(should_alert, elapsed(due, F.coalesce(arrival, now))).otherwise(0)
    statuses = deliveries.select(
        "delivery_id",
        "partner_id",
        status.alias("status"),
        lateness.alias("lateness_seconds"),
        should_alert.alias("alert"),
    )
    alerts = statuses.where("alert").drop("alert").withColumn("checked_at", now)
    Table(deliveries.sparkSession, alerts_path).append_unseen(
        alerts, ["delivery_id", "status"]
    )
    return statuses


def score_partners(
    deliveries: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarise timeliness, recommendations and the most frequent rejection reason per partner."""
    accepted = F.col("accepted")
    dataset = F.col("dataset")
    evaluations = (
        count_validation_results(records, lines)
        .groupBy("delivery_id")
        .agg(
            F.sum("records").alias("input_records"),
            _count_records(~accepted).alias("rejected_records"),
            build_recommendation(
                _count_records(accepted & (dataset == "customers")),
                _count_records(accepted & (dataset == "events")),
                _count_records(~accepted),
            ),
            *(
                _count_records(has_error_code(code)).alias(code)
                for code in CODE_CATALOGUE
            ),
        )
    )
    total, rejected = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("input_records", "rejected_records")
    )
    ranking = (
        F.struct((-F.sum(code)).alias("rank"), F.lit(code).alias("code"))
        for code in CODE_CATALOGUE
    )
    recommendation = F.col("recommendation")
    evaluated_id = F.when(recommendation.isNotNull(), F.col("delivery_id"))
    return (
        deliveries.join(evaluations, "delivery_id", "left")
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("scheduled_count"),
            F.count_if(F.col("arrived_at").isNull()).alias("missing_count"),
            F.count_if(F.col("arrived_at") > F.col("due_at")).alias("late_count"),
            F.count_if(recommendation == "proceed").alias("proceed_count"),
            F.count_if(recommendation == "proceed_with_conditions").alias(
                "conditions_count"
            ),
            F.count_if(recommendation == "stop").alias("stop_count"),
            total.alias("input_records"),
            rejected.alias("rejected_records"),
            percent(rejected, total).alias("rejected_percent"),
            F.when(rejected > 0, F.array_min(F.array(*ranking))["code"]).alias(
                "top_reason"
            ),
            F.max_by(recommendation, evaluated_id).alias("latest_recommendation"),
        )
    )


def compute_segment_coverage(
    deliveries: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per partner and country, count the customers referenced by any of the partner's events."""
    partners = deliveries.select("delivery_id", "partner_id")
    references = parse_events(lines).select("delivery_id", "customer_id")
    combined = union_all(
        [select_accepted_customers(records, "country_code"), references.distinct()]
    )
    is_customer = F.col("country_code").isNotNull()
    customer_count = F.count("*")
    active_count = F.count_if("is_active")
    return (
        combined.join(partners, "delivery_id")
        .groupBy("partner_id", "customer_id")
        .agg(
            F.max_by("country_code", F.when(is_customer, F.col("delivery_id"))).alias(
                "country_code"
            ),
            F.bool_or(~is_customer).alias("is_active"),
        )
        .where(is_customer)
        .groupBy("partner_id", "country_code")
        .agg(
            customer_count.alias("valid_customers"),
            active_count.alias("customers_with_activity"),
            percent(active_count, customer_count).alias("activity_percent"),
        )
    )


def _count_records(condition: Column) -> Column:
    """Sum the pre-aggregated `records` counts of the rows that meet the condition."""
    return F.sum(F.when(condition, F.col("records")).otherwise(0))


def _count_defects(measure: str) -> Column:
    return _count_records(has_error_code(*DEFECT_CODES[measure]))


def _build_measure_rows(
    measures: Mapping[str, tuple[Column, Column, Column]],
) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                hit_count.alias("hit_count"),
                base_count.alias("base_count"),
                percent(hit_count, base_count).alias("hit_percent"),
                passed.alias("passed"),
            )
            for name, (hit_count, base_count, passed) in measures.items()
        )
    )
