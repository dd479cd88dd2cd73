"""On-demand reprocessing from the archive: replays against new rules, and backfills."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.csv_blocks import select_file_contents
from feedgate.operators.unions import union_all
from feedgate.plans.inbox.content import parse_data_records, find_rule_violations
from feedgate.plans.inbox.curated import build_curated_records, get_curated_table
from feedgate.plans.inbox.decisions import PARTNER_FILE
from feedgate.plans.inbox.file_schema import (
    FileSchema,
    delivery_date,
    filename_date_text,
)
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.inbox.stages import in_partner_folder
from feedgate.runs import Run, run_concurrently
from feedgate.storage.objects import read_objects
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import Table


class ArchiveError(RuntimeError):
    """An archived file is missing or no longer matches the checksum recorded at ingestion."""


@dataclass(frozen=True)
class Replay:
    """A request to reprocess files whose file name date falls within an inclusive range."""

    replay_id: str
    replay_reason: str
    first_day: date
    last_day: date

    def label(self, df: DataFrame) -> DataFrame:
        """Add the request's fields as columns."""
        return df.withColumns(
            {name: F.lit(value) for name, value in asdict(self).items()}
        )


def replay_files(
    stage_root: str, schema: FileSchema, rules: DataFrame, request: Replay
) -> DataFrame:
    """Validate archived files against their checksums and `rules`, returning one row per file.

    A replay skips the resend check and doesn't modify the archive or the original decisions.
    Results are appended to the ledger's `replays` table once per replay ID.
    """
    spark = rules.sparkSession
    ledger = Ledger(spark, stage_root)
    if not _was_completed(ledger.replays, request):
        in_range = filename_date_text("-").between(
            request.first_day.isoformat(), request.last_day.isoformat()
        )
        results = _build_replay_results(
            read_archive(spark, stage_root, in_range), schema, rules
        )
        ledger.replays.append(Run().stamp(request.label(results)))
    return ledger.replays.read().where(F.col("replay_id") == request.replay_id)


def backfill(
    spark: SparkSession, stage_root: str, curated_path: str, request: Replay
) -> None:
    """Rebuild only the requested dates of the curated table from the archive.

    Nothing is replaced unless every checksum matches. Before and after record counts are logged in
    the ledger's `backfills` table, and a request already recorded there is skipped.
    """
    ledger = Ledger(spark, stage_root)
    table = get_curated_table(spark, curated_path)
    if _was_completed(ledger.backfills, request):
        return
    date_range = (request.first_day, request.last_day)
    in_range = F.col("delivery_date").between(*date_range)
    files, records_before = run_concurrently(
        spark,
        lambda: read_archive(spark, stage_root, delivery_date().between(*date_range)),
        lambda: table.read().where(in_range).count() if table.exists() else 0,
    )
    if failed_file := files.where("not checksum_verified").select("key").first():
        raise ArchiveError(f"missing or changed in the archive: {failed_file.key}")

    table.replace_where(
        in_range,
        build_curated_records(files).withColumn("load_id", F.lit(request.replay_id)),
    )
    audit_counts = (
        table.read()
        .where(in_range)
        .agg(F.count("*").alias("records_after"))
        .withColumn("records_before", F.lit(records_before).cast("bigint"))
        .withColumn("counts_match", F.col("records_after") == F.col("records_before"))
    )
    ledger.backfills.append(Run().stamp(request.label(audit_counts)))


def read_archive(spark: SparkSession, stage_root: str, predicate: Column) -> DataFrame:
    """Read the blocks of archived files whose ledger entry matches `predicate`.

    `checksum_verified` is set on each file's last block. Object keys come from the ledger, which
    avoids listing the archive and allows missing files to be detected.
    """
    entries = Ledger(spark, stage_root).archived().where(predicate)
    keys = entries.select(
        *PARTNER_FILE,
        "calculated_sha256",
        in_partner_folder("archive_key").alias("key"),
    )
    is_intact = F.col("content").isNotNull() & (
        F.col("sha256") == F.col("calculated_sha256")
    )
    files = read_objects(keys, stage_root).withColumn("checksum_verified", is_intact)
    return materialize(files, "archive")


def _build_replay_results(
    files: DataFrame, schema: FileSchema, rules: DataFrame
) -> DataFrame:
    records = parse_data_records(select_file_contents(files, *PARTNER_FILE), schema)
    metric_inputs = union_all(
        [
            files.select(*PARTNER_FILE, "checksum_verified"),
            records.select(*PARTNER_FILE, "record_number"),
            find_rule_violations(records, schema, rules).select(
                *PARTNER_FILE, "reason"
            ),
        ]
    )
    is_valid = F.col("checksum_verified") & (F.col("violation_count") == 0)
    return (
        metric_inputs.groupBy(*PARTNER_FILE)
        .agg(
            F.bool_and("checksum_verified").alias("checksum_verified"),
            F.count("record_number").alias("record_count"),
            F.count("reason").alias("violation_count"),
        )
        .withColumn("result", F.when(is_valid, "replayed").otherwise("rejected"))
    )


def _was_completed(ledger_table: Table, request: Replay) -> bool:
    if not ledger_table.exists():
        return False
    matching_entries = ledger_table.read().where(
        F.col("replay_id") == request.replay_id
    )
    previous_request = matching_entries.select(*asdict(request)).first()
    if previous_request and Replay(**previous_request.asDict()) != request:
        raise ValueError(f"replay id {request.replay_id} was used for another request")
    return previous_request is not None
