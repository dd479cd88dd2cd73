"""Append-only audit trail for a stage root."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.plans.inbox.content import FILE_KEY
from feedgate.plans.inbox.decisions import PARTNER_FILE
from feedgate.storage.paths import join_path
from feedgate.storage.tables import UpsertTable, Table

_CONTENT_KEY = [*FILE_KEY, "calculated_sha256"]


class Ledger:
    """The `decisions`, `errors`, `replays` and `backfills` tables in the `ledger` directory."""

    def __init__(self, spark: SparkSession, stage_root: str):
        self.decisions = Table(spark, join_path(stage_root, "ledger", "decisions"))
        self.errors = UpsertTable(
            spark,
            join_path(stage_root, "ledger", "errors"),
            [*_CONTENT_KEY, "record_number", "field"],
        )
        self.replays = Table(spark, join_path(stage_root, "ledger", "replays"))
        self.backfills = Table(spark, join_path(stage_root, "ledger", "backfills"))

    def record_errors(self, outcomes: DataFrame, errors: DataFrame) -> None:
        """Upsert row errors. They take effect only once their `outcomes` are in `decisions`."""
        matched_errors = lookup(
            errors, outcomes.select(*_CONTENT_KEY), FILE_KEY, "inner"
        )
        self.errors.upsert(matched_errors.withColumnRenamed("reason", "error"))

    def latest(self) -> DataFrame:
        """Return the latest decision per file. A deferred file gets a new one once complete."""
        return get_first_per_key(
            self.decisions.read(), FILE_KEY, [F.desc("recorded_at")]
        )

    def archived(self) -> DataFrame:
        """Return the earliest validated decision for each archived file."""
        validated = self.decisions.read().where(F.col("status") == "validated")
        return get_first_per_key(validated, PARTNER_FILE, ["recorded_at"])

    def evidence(self) -> DataFrame:
        """Return failure details for quarantined and conflicting files, using only the ledger.

        Content validation failures produce one row per error. Other failures produce one row with
        record number 0, including `expected` and `actual` checksums for mismatches and conflicts.
        """
        reason = F.col("reason")
        rejected = self.latest().where(F.col("status").isin("quarantined", "conflict"))
        rejected = rejected.withColumn("reason", F.coalesce(reason, "status"))
        is_content_failure = reason == "schema_validation_failed"

        def select_checksum(mismatch_column: str, conflict_column: str) -> Column:
            mismatch = F.when(reason == "checksum_mismatch", F.array(mismatch_column))
            return mismatch.when(reason == "conflict", F.array(conflict_column))

        file_errors = rejected.where(~is_content_failure).select(
            *FILE_KEY,
            F.lit(0).cast("bigint").alias("record_number"),
            F.lit("").alias("field"),
            "partner_id",
            "reason",
            reason.alias("error"),
            select_checksum("declared_sha256", "first_sha256").alias("expected"),
            select_checksum("calculated_sha256", "declared_sha256").alias("actual"),
        )
        content_failures = rejected.where(is_content_failure).select(
            *_CONTENT_KEY, "partner_id", "reason"
        )
        row_errors = lookup(self.errors.read(), content_failures, _CONTENT_KEY, "inner")
        return file_errors.unionByName(row_errors.drop("calculated_sha256"))

    def unchanged(self, arrivals: DataFrame) -> DataFrame:
        """Return the latest outcomes of listed files whose size and arrival times are unchanged."""
        arrival_times = F.struct("arrived_at", "checksum_at", "marker_at").alias(
            "times"
        )
        listed_files = arrivals.select(
            *FILE_KEY, arrival_times, F.col("size_bytes").alias("listed_bytes")
        )
        latest = self.latest().drop("run_id", "recorded_at")
        return (
            latest.select("*", arrival_times)
            .join(listed_files, [*FILE_KEY, "times"])
            .where(F.coalesce("listed_bytes", "size_bytes") == F.col("size_bytes"))
            .select(*latest.columns)
        )

    def unrecorded(self, outcomes: DataFrame) -> DataFrame:
        """Return outcomes that are new or differ from the file's latest recorded decision."""
        if not self.decisions.exists():
            return outcomes
        comparison_key = F.struct(
            "status", "reason", "declared_sha256", "calculated_sha256"
        )
        recorded_keys = self.latest().select(*FILE_KEY, comparison_key.alias("finding"))
        keyed_outcomes = outcomes.withColumn("finding", comparison_key)
        return keyed_outcomes.join(
            recorded_keys, recorded_keys.columns, "left_anti"
        ).select(*outcomes.columns)
