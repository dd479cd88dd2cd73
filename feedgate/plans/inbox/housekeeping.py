"""Operational reports on retention, file integrity and overdue completion markers."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.checks import matching_condition_names
from feedgate.functions.times import elapsed, add_duration
from feedgate.plans.inbox.content import FILE_KEY
from feedgate.plans.inbox.decisions import list_deliveries
from feedgate.plans.inbox.file_schema import FileSchema
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.inbox.stages import (
    KEY_COLUMNS,
    STAGES,
    in_partner_folder,
    upload_quarantine_key,
)
from feedgate.storage.objects import hash_objects
from feedgate.storage.tables import Table

RETENTION_PERIODS = {
    "landing": timedelta(days=7),
    "validated": timedelta(days=30),
    "quarantined": timedelta(days=60),
    "archived": timedelta(days=365),
    "curated": timedelta(days=365),
}


def build_retention_report(
    outcomes: DataFrame,
    as_of: datetime,
    periods: Mapping[str, timedelta] = RETENTION_PERIODS,
) -> DataFrame:
    """List every stored copy with its expiry time, from ingestion outcomes or ledger entries.

    The landing copy of a file that wasn't validated is retained indefinitely for auditing. Nothing
    is deleted here; the storage owner is responsible for removing expired copies.
    """
    if set(periods) != set(STAGES):
        raise ValueError(f"give one period for each of {', '.join(STAGES)}")
    stage = F.col("stage")
    is_validated = F.col("status") == "validated"
    stage_conditions = dict.fromkeys(STAGES, is_validated) | {
        "landing": F.col("classification") == "new",
        "quarantined": F.col("status") == "quarantined",
    }
    stage_expiries = (
        F.when(stage == name, add_duration("arrived_at", period))
        for name, period in periods.items()
    )
    expiry = F.when(is_validated | (stage != "landing"), F.coalesce(*stage_expiries))
    return (
        outcomes.withColumn(
            "stage", F.explode(matching_condition_names(stage_conditions))
        )
        .select(*FILE_KEY, "stage", "size_bytes", expiry.alias("expires_at"))
        .withColumn(
            "expired", F.coalesce(F.col("expires_at") <= F.lit(as_of), F.lit(False))
        )
    )


def audit_stages(spark: SparkSession, stage_root: str) -> DataFrame:
    """Verify each copy's checksum against the ledger; `state` is intact, changed or missing."""
    quarantine_key = F.when(F.col("status") == "quarantined", upload_quarantine_key())
    keys = F.when(F.col("classification") == "new", F.array(*KEY_COLUMNS)).otherwise(
        F.array(quarantine_key)
    )
    expected_copies = (
        Ledger(spark, stage_root)
        .latest()
        .withColumn("key", F.explode(keys))
        .dropna(subset="key")
        .select(
            *FILE_KEY,
            F.substring_index("key", "/", 1).alias("stage"),
            in_partner_folder("key").alias("key"),
            "calculated_sha256",
        )
    )
    state = (
        F.when(F.col("sha256").isNull(), "missing")
        .when(F.col("sha256") == F.col("calculated_sha256"), "intact")
        .otherwise("changed")
    )
    return hash_objects(expected_copies, stage_root).select(
        *FILE_KEY, "stage", state.alias("state")
    )


def find_overdue_markers(
    objects: DataFrame,
    schema: FileSchema,
    timeout: timedelta,
    as_of: datetime,
    alerts_path: str,
) -> DataFrame:
    """Find validly named files with no marker within `timeout`. Alert once per file and state."""
    now = F.lit(as_of)
    wait_end = F.coalesce("marker_at", now)
    overdue = (
        list_deliveries(objects.where(F.col("arrived_at") <= now))
        .where(schema.allows_name() & (wait_end > add_duration("arrived_at", timeout)))
        .select(
            *FILE_KEY,
            "partner_id",
            F.when(F.col("marker_at").isNull(), "missing")
            .otherwise("late")
            .alias("state"),
            elapsed("arrived_at", wait_end).alias("waited_seconds"),
        )
    )
    alerts = overdue.withColumn("checked_at", now)
    Table(objects.sparkSession, alerts_path).append_unseen(alerts, [*FILE_KEY, "state"])
    return overdue
