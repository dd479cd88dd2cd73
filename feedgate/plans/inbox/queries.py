"""File delivery jobs that run on a directory of landed tables with default parameters."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.inbox import content, decisions, housekeeping
from feedgate.plans.inbox.content import FILE_KEY
from feedgate.plans.inbox.curated import (
    CustomerLists,
    get_curated_table,
    load_curated,
    select_validated_files,
)
from feedgate.plans.inbox.decisions import PARTNER_FILE
from feedgate.plans.inbox.file_schema import CUSTOMER_FILES
from feedgate.plans.inbox.ingestion import ingest
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.inbox.outbound import deliver
from feedgate.plans.inbox.recovery import Replay, backfill, replay_files
from feedgate.plans.inbox.stages import KEY_COLUMNS
from feedgate.runs import run_concurrently
from feedgate.sources.csv_files import load_csv_files
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import materialize, scratch_dir

RULES_VERSION = 1
CHECKED_AT = datetime(2025, 6, 1, tzinfo=UTC)
MARKER_WINDOW = timedelta(hours=1)
# The first run merges files through mid-April; the second merges all remaining files.
MERGE_CUT_OFFS = (date(2025, 4, 15), None)
REPLAY = Replay("replay-1", "rules tightened", date(2025, 3, 1), date(2025, 4, 15))
BACKFILL = Replay("backfill-1", "rebuild April", date(2025, 4, 1), date(2025, 4, 30))


def delivery_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each data file independently and mark it validated, quarantined or deferred."""
    digest = F.when(F.col("status") == "validated", F.col("calculated_sha256"))
    return decisions.validate_files(
        _load_inbox(spark, data_dir), CUSTOMER_FILES
    ).select(*FILE_KEY, "status", "reason", digest.alias("sha256"), "error_count")


def delivery_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all structural and field errors in the delivered files."""
    return content.find_row_errors(_load_inbox(spark, data_dir), CUSTOMER_FILES).drop(
        "expected", "actual"
    )


def raw_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files and records using each file's header, preserving extra columns."""
    files = content.select_data_files(_load_inbox(spark, data_dir))
    return load_csv_files(
        files, CUSTOMER_FILES.columns, scratch_dir(spark, "raw_records")
    )


def delivery_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field rule violations in the delivered files."""
    records = content.parse_data_records(
        content.select_data_files(_load_inbox(spark, data_dir)), CUSTOMER_FILES
    )
    return content.find_rule_violations(
        records, CUSTOMER_FILES, _load_rules(spark, data_dir)
    )


def delivery_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each data file's character encoding and first invalid line."""
    return content.check_encoding(_load_inbox(spark, data_dir))


def delivery_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each received file as new, duplicate or conflicting."""
    deliveries = decisions.list_deliveries(_load_inbox(spark, data_dir)).drop(
        "calculated_sha256"
    )
    return (
        decisions.classify_deliveries(
            materialize(deliveries, "deliveries"), CUSTOMER_FILES
        )
        .dropna(subset="classification")
        .select(
            *FILE_KEY, "partner_id", "ready_at", "classification", "first_upload_id"
        )
    )


def delivery_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return each data file's final status and object keys."""
    results = _ingest(spark, data_dir, scratch_dir(spark, "stages"))
    return results.select(*FILE_KEY, "partner_id", "status", "reason", *KEY_COLUMNS)


def delivery_audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return the resulting ledger entries."""
    stage_root = scratch_dir(spark, "stages")
    _ingest(spark, data_dir, stage_root)
    entries = Ledger(spark, stage_root).decisions.read()
    return entries.select(
        *FILE_KEY,
        "partner_id",
        "arrived_at",
        "size_bytes",
        "declared_sha256",
        "calculated_sha256",
        "checks_run",
        F.col("status").alias("decision"),
        F.col("archive_key").isNotNull().alias("archived"),
        "recorded_at",
    )


def delivery_failure_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's failure details (errors, header or checksums) for each rejected file."""
    stage_root = scratch_dir(spark, "stages")
    _ingest(spark, data_dir, stage_root)
    return Ledger(spark, stage_root).evidence()


def delivery_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each recorded copy exists in its stage and matches its original checksum."""
    stage_root = scratch_dir(spark, "stages")
    _ingest(spark, data_dir, stage_root)
    return housekeeping.audit_stages(spark, stage_root)


def delivery_curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records from all validated files."""
    return _curate(spark, data_dir, scratch_dir(spark, "curated")).drop("load_id")


def delivery_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert all validated files and return each partner's current customers."""
    files = select_validated_files(_load_inbox(spark, data_dir))
    customer_lists = CustomerLists(spark, scratch_dir(spark, "customer_lists"))
    for cut_off in MERGE_CUT_OFFS:
        customer_lists.merge(files, through=cut_off)
    return customer_lists.read()


def delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a date range from the archive against the field rules and return the results."""
    stage_root = scratch_dir(spark, "stages")
    _ingest(spark, data_dir, stage_root)
    return replay_files(
        stage_root, CUSTOMER_FILES, _load_rules(spark, data_dir), REPLAY
    ).select(
        *PARTNER_FILE,
        "replay_id",
        "replay_reason",
        "checksum_verified",
        "record_count",
        "violation_count",
        "result",
    )


def delivery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one month from the archive and summarize the curated table by date and load ID."""
    stage_root = scratch_dir(spark, "stages")
    curated_path = scratch_dir(spark, "curated")
    run_concurrently(
        spark,
        lambda: _ingest(spark, data_dir, stage_root),
        lambda: _curate(spark, data_dir, curated_path),
    )
    backfill(spark, stage_root, curated_path, BACKFILL)
    return (
        get_curated_table(spark, curated_path)
        .read()
        .groupBy("delivery_date", "load_id")
        .agg(
            F.count_distinct(*PARTNER_FILE).alias("file_count"),
            F.count("*").alias("record_count"),
        )
        .select("delivery_date", "file_count", "record_count", "load_id")
    )


def delivery_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every copy that ingestion stores, with its expiry time."""
    outcomes = decisions.validate_deliveries(
        _load_inbox(spark, data_dir), CUSTOMER_FILES
    ).outcomes
    return housekeeping.build_retention_report(outcomes, CHECKED_AT)


def delivery_overdue_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose completion marker arrived late or is still missing."""
    objects = _load_inbox(spark, data_dir)
    alerts_path = scratch_dir(spark, "marker_alerts")
    return housekeeping.find_overdue_markers(
        objects, CUSTOMER_FILES, MARKER_WINDOW, CHECKED_AT, alerts_path
    )


def outbound_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each partner's current customer list and return the file manifest."""
    customer_lists = CustomerLists(spark, scratch_dir(spark, "customer_lists"))
    customer_lists.merge(select_validated_files(_load_inbox(spark, data_dir)))
    return deliver(
        customer_lists.read(), scratch_dir(spark, "outbox"), CHECKED_AT.date()
    )


def _load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inbox_objects")


def _load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    is_current = (F.col("dataset") == "inbox") & (
        F.col("schema_version") == RULES_VERSION
    )
    return load(spark, data_dir, "field_rules").where(is_current)


def _ingest(spark: SparkSession, data_dir: str, stage_root: str) -> DataFrame:
    return ingest(
        spark, landed_path(data_dir, "inbox_objects"), CUSTOMER_FILES, stage_root
    )


def _curate(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    return load_curated(
        select_validated_files(_load_inbox(spark, data_dir)), path, load_id="initial"
    )
