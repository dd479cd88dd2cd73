"""Entry points that run the partner delivery jobs on landed tables with standard parameters."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.partner import (
    activity,
    monitoring,
    profiles,
    publishing,
    quarantine,
    schemas,
    summaries,
    volume,
)
from feedgate.plans.partner.customers import select_accepted_customers, judge_customers
from feedgate.plans.partner.evaluation import evaluate_deliveries
from feedgate.plans.partner.events import (
    select_accepted_events,
    validate_datasets,
    validate_events,
    select_prevalidated_events,
)
from feedgate.plans.partner.identity import cluster_customers
from feedgate.plans.partner.reconciliation import PublicationGate, reconcile
from feedgate.plans.partner.release import DeliveryReleases
from feedgate.runs import Run
from feedgate.sources.api import ApiPollResult, RecordedApi
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import scratch_dir

MAPPING_VERSION = 1
FRESHNESS_CHECKED_AT = datetime(2025, 5, 20, tzinfo=UTC)
WITHDRAWN_FROM = datetime(2025, 5, 1, tzinfo=UTC)
VOLUME_TRAINING_ENDS = datetime(2025, 5, 1, tzinfo=UTC)
ORPHAN_GRACE = timedelta(days=14)
API_FEEDS_BEGIN = datetime(2025, 3, 1, tzinfo=UTC)
# The first poll backfills to mid-April; the second resumes from its watermarks with no cut-off.
POLL_CUT_OFFS = (datetime(2025, 4, 15, tzinfo=UTC), None)


def partner_customer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and all error codes for each customer record."""
    return judge_customers(_load_customers(spark, data_dir)).select(
        "delivery_id", "line_number", "customer_id", "email", "error_codes", "accepted"
    )


def partner_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and all error codes for each event line."""
    return validate_events(
        _events(spark, data_dir), _load_customers(spark, data_dir)
    ).select(
        "delivery_id",
        "line_number",
        "event_id",
        "customer_id",
        "error_codes",
        "accepted",
    )


def partner_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, coverage and an onboarding recommendation for each delivery."""
    return evaluate_deliveries(
        spark, *_get_file_paths(data_dir), scratch_dir(spark, "evaluation")
    )


def customer_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accepted customers and their lifetime value by delivery and country."""
    customers = select_accepted_customers(
        _load_customers(spark, data_dir), "country_code", "lifetime_value"
    )
    return summaries.summarise_countries(customers)


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accepted events, customers and purchase amount by delivery and event type."""
    lines = _events(spark, data_dir)
    records = _load_customers(spark, data_dir)
    return summaries.summarise_event_types(
        select_accepted_events(lines, records, "event_type", "amount")
    )


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise events, purchases and spend for each accepted customer."""
    return summaries.summarise_activity(
        select_accepted_customers(_load_customers(spark, data_dir), "country_code"),
        select_prevalidated_events(_events(spark, data_dir), "event_type", "amount"),
    )


def rejection_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by delivery, dataset and reason code."""
    return summaries.summarise_reasons(_build_validation_results(spark, data_dir))


def rejection_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections across all deliveries by standard category and record rule."""
    return summaries.summarise_categories(_build_validation_results(spark, data_dir))


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input with accepted plus rejected counts and return the gate's stored result."""
    records = _load_customers(spark, data_dir)
    lines = _events(spark, data_dir)
    inputs = summaries.union_datasets(records, lines, "delivery_id")
    reconciliation = reconcile(inputs, _build_validation_results(spark, data_dir))
    gate = PublicationGate(spark, scratch_dir(spark, "publication"))
    gate.record(reconciliation, Run())
    return gate.reconciliations.read().select(*reconciliation.columns)


def partner_segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each partner's customers with any activity, by country."""
    return monitoring.compute_segment_coverage(*_load_feed(spark, data_dir))


def acceptance_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery against the proposed onboarding thresholds."""
    records = _load_customers(spark, data_dir)
    lines = _events(spark, data_dir)
    evidence_path = scratch_dir(spark, "threshold_evidence")
    return monitoring.check_thresholds(
        records, lines, monitoring.Thresholds(), evidence_path, Run()
    )


def partner_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record this run's volumes, defect rates, freshness and duration by delivery."""
    metrics_path = scratch_dir(spark, "run_metrics")
    return monitoring.record_run_metrics(
        *_load_feed(spark, data_dir), metrics_path, Run()
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scheduled delivery as on time, late, missing or pending."""
    alerts_path = scratch_dir(spark, "freshness_alerts")
    return monitoring.check_freshness(
        _load_deliveries(spark, data_dir), FRESHNESS_CHECKED_AT, alerts_path
    )


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one onboarding scorecard per partner."""
    return monitoring.score_partners(*_load_feed(spark, data_dir))


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values of each customer column by delivery."""
    return profiles.profile_customer_columns(_load_customers(spark, data_dir))


def event_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile types, missing values and distinct values of each event JSON member by delivery."""
    return profiles.profile_event_members(_events(spark, data_dir))


def event_schema_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema variants in the event feed and their frequencies."""
    return profiles.count_event_shapes(_events(spark, data_dir))


def approx_member_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct string count of each event JSON member across the feed."""
    return profiles.estimate_member_distincts(_events(spark, data_dir))


def delivery_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and distinct key counts for each delivery."""
    return profiles.compute_date_ranges(
        _load_customers(spark, data_dir), _events(spark, data_dir)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each delivery and whether their records conflict."""
    return profiles.find_duplicate_keys(
        _load_customers(spark, data_dir), _events(spark, data_dir)
    )


def missing_values_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing customer values by country and missing event values by event type."""
    return profiles.count_missing_by_segment(
        _load_customers(spark, data_dir), _events(spark, data_dir)
    )


def publish_validated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers from all deliveries and return the typed customer table."""
    deliveries = _load_deliveries(spark, data_dir)
    records = _load_customers(spark, data_dir)
    root = scratch_dir(spark, "publication")
    published = publishing.publish_customers(deliveries, records, root, Run())
    return published.select(
        "customer_id",
        *publishing.customer_target().values,
        "ingestion_timestamp_utc",
        "source_file",
        "ingestion_run_id",
    )


def publish_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events from all deliveries and return the typed event table."""
    root = scratch_dir(spark, "publication")
    return publishing.publish_events(*_load_feed(spark, data_dir), root, Run()).select(
        "event_id",
        *publishing.event_target().values,
        "ingestion_timestamp_utc",
        "source_file",
        "source_line_number",
        "ingestion_run_id",
    )


def publish_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all rejected records with their error codes and content."""
    records = _load_customers(spark, data_dir)
    lines = _events(spark, data_dir)
    return quarantine.write_rejections(
        records, lines, scratch_dir(spark, "quarantine"), Run()
    )


def publish_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and held records by delivery."""
    return publishing.count_outcomes(
        _load_customers(spark, data_dir), _events(spark, data_dir)
    )


def publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all customers, roll back the latest deliveries and return the affected customers."""
    deliveries = _load_deliveries(spark, data_dir)
    root = scratch_dir(spark, "publication")
    publishing.publish_customers(
        deliveries, _load_customers(spark, data_dir), root, Run()
    )
    withdrawn = deliveries.where(F.col("due_at") >= F.lit(WITHDRAWN_FROM))
    return publishing.roll_back_customers(
        withdrawn, root, "deliveries withdrawn", Run()
    )


def partner_delivery_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release or hold each scheduled delivery and report its status and current row counts."""
    releases = DeliveryReleases(spark, scratch_dir(spark, "publication"))
    releases.release(*_load_feed(spark, data_dir), _load_rules(spark, data_dir), Run())
    return releases.report()


def orphan_event_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck orphan events against customers from other deliveries."""
    root = scratch_dir(spark, "quarantine")
    return quarantine.recheck_orphans(*_load_feed(spark, data_dir), ORPHAN_GRACE, root)


def event_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event fields that violate the rules of their delivery's schema version."""
    return schemas.find_event_violations(
        _load_deliveries(spark, data_dir),
        _events(spark, data_dir),
        _load_rules(spark, data_dir),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared and missing required fields under each delivery's schema version."""
    return schemas.find_schema_drift(
        _load_deliveries(spark, data_dir),
        _events(spark, data_dir),
        _load_rules(spark, data_dir),
    )


def schema_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes between consecutive schema versions as additive or breaking."""
    return schemas.classify_schema_changes(_load_rules(spark, data_dir))


def schema_upgrade_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner's event fields that would start failing under the next schema version."""
    return schemas.assess_upgrade(
        _load_deliveries(spark, data_dir),
        _events(spark, data_dir),
        _load_rules(spark, data_dir),
    )


def sensitive_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered field's classification and how many values contain an email address."""
    return schemas.scan_sensitive_data(
        _load_customers(spark, data_dir),
        _events(spark, data_dir),
        _load_rules(spark, data_dir),
    )


def field_contract_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft event schema for each partner from its accepted events."""
    return schemas.infer_event_fields(*_load_feed(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per day and trailing week from stored daily sketches."""
    records = _load_customers(spark, data_dir)
    lines = _events(spark, data_dir)
    sketches = activity.merge_daily_sketches(
        records, lines, scratch_dir(spark, "daily_sketches")
    )
    return activity.estimate_active_customers(sketches)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs by shared email addresses across deliveries."""
    return cluster_customers(_load_customers(spark, data_dir))


def delivery_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recent deliveries' event volumes against baselines fitted on earlier deliveries."""
    volumes = volume.compute_delivery_volumes(
        _load_deliveries(spark, data_dir), _events(spark, data_dir)
    )
    in_training_period = F.col("due_at") < F.lit(VOLUME_TRAINING_ENDS)
    model_path = scratch_dir(spark, "volume_baselines")
    volume.fit_baselines(volumes.where(in_training_period)).save(model_path)
    return volume.check_volumes(
        volumes.where(~in_training_period), volume.Baselines.load(spark, model_path)
    )


def api_incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the recorded partner APIs twice and return the event lines landed for validation."""
    responses = load(spark, data_dir, "api_responses")
    partners = responses.select(
        "partner_id", F.lit(API_FEEDS_BEGIN).alias("watermark")
    ).distinct()
    landing = ApiPollResult(spark, scratch_dir(spark, "api_landing"))
    for cut_off in POLL_CUT_OFFS:
        landing.poll(RecordedApi(responses), partners, cut_off)
    return landing.lines()


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "partner_deliveries")


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "partner_customers")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "partner_events")


def _load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "field_rules")


def _load_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _load_deliveries(spark, data_dir),
        _load_customers(spark, data_dir),
        _events(spark, data_dir),
    )


def _get_file_paths(data_dir: str) -> tuple[str, str]:
    return landed_path(data_dir, "partner_customers"), landed_path(
        data_dir, "partner_events"
    )


def _build_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, events = validate_datasets(
        _load_customers(spark, data_dir), _events(spark, data_dir)
    )
    return summaries.union_datasets(
        customers, events, "delivery_id", "error_codes", "accepted"
    )
