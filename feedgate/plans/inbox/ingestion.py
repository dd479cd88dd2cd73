"""Validate delivered files and copy them to their stages with exactly-once semantics.

The ledger is written last and is the only commit record for a file. Copies left by an interrupted
run are overwritten by the next run and never cause a file to be classified as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.unions import union_all
from feedgate.plans.inbox.content import FILE_KEY
from feedgate.plans.inbox.decisions import (
    PARTNER_FILE,
    validate_deliveries,
    list_arrivals,
    select_objects_for_files,
)
from feedgate.plans.inbox.file_schema import CHECKSUM_SUFFIX, MARKER_SUFFIX, FileSchema
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.inbox.stages import (
    in_partner_folder,
    stage_keys,
    upload_quarantine_key,
)
from feedgate.runs import Run, run_concurrently
from feedgate.sources.inbox import open_inbox
from feedgate.storage.scratch import materialize


def ingest(
    spark: SparkSession, inbox_path: str, schema: FileSchema, stage_root: str
) -> DataFrame:
    """Validate, store and record inbox files, and return each file's outcome and object keys.

    New files are copied to landing with their sidecars. Valid files also go to the validated,
    archived and curated stages, and invalid files to quarantine. Resends and deferred files aren't
    stored, and the inbox is never modified. Files whose listing metadata matches their latest
    ledger entry aren't read again.
    """
    inbox = open_inbox(spark, inbox_path)
    ledger = Ledger(spark, stage_root)
    ledger_entries, unchanged, objects_to_read = None, [], None
    if ledger.decisions.exists():
        ledger_entries, arrivals = ledger.decisions.read(), list_arrivals(inbox.listing)
        unchanged = [materialize(ledger.unchanged(arrivals), "settled")]
        objects_to_read = select_objects_for_files(
            inbox.listing, arrivals.join(*unchanged, FILE_KEY, "left_anti")
        )

    objects = inbox.read(objects_to_read)
    outcomes, errors = validate_deliveries(objects, schema, ledger_entries)
    results = materialize(outcomes.withColumns(stage_keys(schema)), "outcomes")
    pending = ledger.unrecorded(results)
    if ledger_entries is None or not pending.isEmpty():
        run_concurrently(
            spark,
            lambda: inbox.copy(
                objects, _build_copy_plan(pending, ledger_entries), stage_root
            ),
            lambda: ledger.record_errors(pending, errors),
        )
        ledger.decisions.append(Run().stamp(pending))
    return union_all([results, *unchanged])


def _build_copy_plan(pending: DataFrame, ledger_entries: DataFrame | None) -> DataFrame:
    """Return the destination `keys` for each inbox object, relative to the stage root."""
    status = F.col("status")
    name = F.col("object_name")
    landing_key = F.col("landing_key")
    needs_upload_key = (status == "quarantined") & F.col("classification").isNull()
    destination_keys = (
        landing_key,
        F.when(status == "validated", F.col("destination_key")),
        F.col("archive_key"),
        F.col("curated_key"),
        F.when(needs_upload_key, upload_quarantine_key()),
    )
    copies = [(name, key) for key in destination_keys] + [
        (F.concat(name, F.lit(suffix)), F.concat(landing_key, F.lit(suffix)))
        for suffix in (CHECKSUM_SUFFIX, MARKER_SUFFIX)
    ]
    copy_structs = (
        F.struct(source.alias("object_name"), key.alias("key"))
        for source, key in copies
    )
    stage_copies = pending.select(
        "upload_id", "partner_id", F.inline(F.array(*copy_structs))
    )
    quarantine_copies = _resolve_quarantine_key_owners(pending, ledger_entries).select(
        "upload_id", *PARTNER_FILE, F.col("destination_key").alias("key")
    )
    return (
        union_all([stage_copies, quarantine_copies])
        .dropna(subset="key")
        .groupBy(*FILE_KEY)
        .agg(F.collect_list(in_partner_folder("key")).alias("keys"))
    )


def _resolve_quarantine_key_owners(
    pending: DataFrame, ledger_entries: DataFrame | None
) -> DataFrame:
    """Resolve quarantine key collisions: prefer the received upload, then the lowest upload ID."""
    candidates = pending.withColumn("is_pending", F.lit(True))
    if ledger_entries is not None:
        candidates = union_all([candidates, ledger_entries])
    precedence = [
        F.col("classification").isNull(),
        "upload_id",
        F.col("is_pending").isNull(),
    ]
    quarantined = candidates.where(F.col("status") == "quarantined")
    return get_first_per_key(quarantined, PARTNER_FILE, precedence).where("is_pending")
