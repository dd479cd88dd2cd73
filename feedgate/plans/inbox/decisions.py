"""Validate delivered files and classify them as new, duplicate or conflicting."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import first_failure, translate
from feedgate.functions.text import null_if_empty
from feedgate.operators.csv_blocks import is_split_into_blocks
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.unions import union_all
from feedgate.plans.inbox.content import FILE_KEY, is_data_file, find_row_errors
from feedgate.plans.inbox.file_schema import CHECKSUM_SUFFIX, MARKER_SUFFIX, FileSchema
from feedgate.storage.scratch import materialize

PARTNER_FILE = ["partner_id", "object_name"]
CHECKS = ["filename", "marker", "checksum_file", "resend", "checksum", "content"]

# Maps each reason code to the last check in `CHECKS` that ran for the file.
_LAST_CHECK_BY_REASON = {
    "invalid_filename": "filename",
    "delivery_not_complete": "marker",
    "checksum_file_missing": "checksum_file",
    "invalid_checksum_file": "checksum_file",
    "checksum_mismatch": "checksum",
    "schema_validation_failed": "content",
    "all_checks_passed": "content",
}
_LEADING_DIGEST_PATTERN = r"(?U)\A\s*+([0-9a-fA-F]{64})(?:\s|\z)"


class ValidationResult(NamedTuple):
    """The outcome for each file, and the row errors of files that failed content validation."""

    outcomes: DataFrame
    errors: DataFrame


def data_file_name() -> Column:
    """Return the data file name for an object, stripping the suffix if it is a sidecar."""
    without_suffix = F.regexp_replace("object_name", r"\.\w+\z", "")
    return F.when(is_data_file(), F.col("object_name")).otherwise(without_suffix)


def select_objects_for_files(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a listing to the given data files and their sidecars."""
    file_keys = files.select("upload_id", F.col("object_name").alias("data_file"))
    keyed_listing = listing.withColumn("data_file", data_file_name())
    return keyed_listing.join(file_keys, file_keys.columns, "left_semi").drop(
        "data_file"
    )


def list_arrivals(listing: DataFrame) -> DataFrame:
    """Return one row per data file in a listing, with its size and sidecar arrival times.

    `ready_at` is the latest arrival time of the three objects, or null if any is missing.
    """
    return _aggregate_by_data_file(listing)


def list_deliveries(objects: DataFrame) -> DataFrame:
    """Like `list_arrivals` for loaded objects, adding the declared and calculated checksums."""
    content = F.col("content")
    if not is_split_into_blocks(objects):
        size = F.length(content).cast("bigint")
        single_block_columns = {
            "block": F.lit(0),
            "size_bytes": size,
            "sha256": F.sha2(content, 256),
        }
        objects = objects.withColumns(single_block_columns)
    is_checksum = F.col("object_name").endswith(CHECKSUM_SUFFIX)
    text = F.try_validate_utf8(content.cast("string"))
    digest = null_if_empty(F.lower(F.regexp_extract(text, _LEADING_DIGEST_PATTERN, 1)))
    # Use the first non-blank block. Invalid UTF-8 in any block takes priority and yields null.
    priority = F.when(text.isNull(), -1).when(text.rlike(r"(?U)\S"), F.col("block"))
    return _aggregate_by_data_file(
        objects,
        F.max(F.when(is_data_file(), F.col("sha256"))).alias("calculated_sha256"),
        F.min_by(F.when(is_checksum, digest), F.when(is_checksum, priority)).alias(
            "declared_sha256"
        ),
    )


def validate_files(objects: DataFrame, schema: FileSchema) -> DataFrame:
    """Return `list_deliveries` with a per-file validation `status`, `reason` and `error_count`."""
    return _with_validation_status(
        list_deliveries(objects), find_row_errors(objects, schema), schema
    )


def classify_deliveries(
    deliveries: DataFrame, schema: FileSchema, ledger_entries: DataFrame | None = None
) -> DataFrame:
    """Add `classification` (new, duplicate or conflict), `first_upload_id` and `first_sha256`.

    All three are null for a file that doesn't count as received because its name or sidecars are
    invalid. An upload already classified as new in `ledger_entries` remains the first for its name.
    """
    has_sidecars = F.col("marker_at").isNotNull() & F.col("declared_sha256").isNotNull()
    is_received = schema.allows_name() & has_sidecars
    columns = [*PARTNER_FILE, "ready_at", "upload_id", "declared_sha256"]
    candidates = deliveries.where(is_received).select(
        *columns, F.lit(False).alias("is_recorded")
    )
    if ledger_entries is not None:
        recorded_as_new = ledger_entries.where(F.col("classification") == "new")
        candidates = union_all(
            [
                candidates,
                recorded_as_new.select(*columns, F.lit(True).alias("is_recorded")),
            ]
        )
    first_uploads = get_first_per_key(
        candidates, PARTNER_FILE, [F.desc("is_recorded"), "ready_at", "upload_id"]
    )
    first_uploads = first_uploads.select(
        *PARTNER_FILE, F.struct("upload_id", "declared_sha256").alias("first")
    )

    classification = (
        F.when(F.col("declared_sha256") != F.col("first.declared_sha256"), "conflict")
        .when(F.col("upload_id") != F.col("first.upload_id"), "duplicate")
        .otherwise("new")
    )
    return lookup(deliveries, first_uploads, PARTNER_FILE).select(
        *deliveries.columns,
        F.when(is_received, classification).alias("classification"),
        F.when(is_received, F.col("first.upload_id")).alias("first_upload_id"),
        F.when(is_received, F.col("first.declared_sha256")).alias("first_sha256"),
    )


def validate_deliveries(
    objects: DataFrame, schema: FileSchema, ledger_entries: DataFrame | None = None
) -> ValidationResult:
    """Like `validate_files`, but use the classification as the status of a resent file.

    `checks_run` lists the checks that ran for each file. Content is validated last, so only new
    files with a matching checksum are parsed.
    """
    classified = classify_deliveries(
        materialize(list_deliveries(objects), "deliveries"), schema, ledger_entries
    )
    files_to_parse = classified.where(
        (F.col("classification") == "new") & _checksum_matches()
    ).select(*FILE_KEY)
    errors = materialize(
        find_row_errors(objects.join(files_to_parse, FILE_KEY, "left_semi"), schema),
        "errors",
    )

    is_resend = F.coalesce(F.col("classification") != "new", F.lit(False))
    last_check = F.when(is_resend, "resend").otherwise(
        translate(F.col("reason"), _LAST_CHECK_BY_REASON)
    )
    check_count = F.array_position(F.lit(CHECKS), last_check).cast("int")
    outcomes = _with_validation_status(classified, errors, schema).withColumns(
        {
            "status": F.when(is_resend, F.col("classification")).otherwise(
                F.col("status")
            ),
            "reason": F.when(~is_resend, F.col("reason")),
            "checks_run": F.slice(F.lit(CHECKS), 1, check_count),
        }
    )
    return ValidationResult(outcomes, errors)


def _checksum_matches() -> Column:
    return F.col("declared_sha256") == F.col("calculated_sha256")


def _with_validation_status(
    deliveries: DataFrame, errors: DataFrame, schema: FileSchema
) -> DataFrame:
    errors_per_file = errors.groupBy(*FILE_KEY).agg(F.count("*").alias("error_count"))
    failure = first_failure(
        {
            "invalid_filename": schema.allows_name(),
            "delivery_not_complete": F.col("marker_at").isNotNull(),
            "checksum_file_missing": F.col("checksum_at").isNotNull(),
            "invalid_checksum_file": F.col("declared_sha256").isNotNull(),
            "checksum_mismatch": _checksum_matches(),
            "schema_validation_failed": F.col("error_count").isNull(),
        }
    )
    reason = F.col("reason")
    status = (
        F.when(reason == "all_checks_passed", "validated")
        .when(reason == "delivery_not_complete", "deferred")
        .otherwise("quarantined")
    )
    error_count = F.when(
        reason == "schema_validation_failed", F.col("error_count")
    ).otherwise(0)
    return (
        deliveries.join(errors_per_file, FILE_KEY, "left")
        .withColumn("reason", F.coalesce(failure, F.lit("all_checks_passed")))
        .withColumns({"status": status, "error_count": error_count})
    )


def _aggregate_by_data_file(objects: DataFrame, *aggregates: Column) -> DataFrame:
    name = F.col("object_name")
    arrived_at = F.col("arrived_at")
    data_file_columns = ("partner_id", "arrived_at", "size_bytes")
    is_complete = F.col("checksum_at").isNotNull() & F.col("marker_at").isNotNull()
    last_arrival = F.greatest(arrived_at, "checksum_at", "marker_at")
    return (
        objects.groupBy("upload_id", data_file_name().alias("object_name"))
        .agg(
            *(
                F.max(F.when(is_data_file(), F.col(column))).alias(column)
                for column in data_file_columns
            ),
            F.max(F.when(name.endswith(CHECKSUM_SUFFIX), arrived_at)).alias(
                "checksum_at"
            ),
            F.max(F.when(name.endswith(MARKER_SUFFIX), arrived_at)).alias("marker_at"),
            *aggregates,
        )
        .where(arrived_at.isNotNull())
        .withColumn("ready_at", F.when(is_complete, last_arrival))
    )
