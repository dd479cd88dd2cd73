"""Storage layout for delivered files: one directory per partner, with a subdirectory per stage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.text import safe_file_name
from feedgate.plans.inbox.file_schema import FileSchema, filename_date_text

STAGES = ("landing", "validated", "quarantined", "archived", "curated")
KEY_COLUMNS = ("landing_key", "destination_key", "archive_key", "curated_key")


def stage_key(stage: str, schema: FileSchema) -> Column:
    """Build the partner-relative key `STAGE/DATASET/YYYY/MM/DD/NAME` for a validly named file."""
    if stage not in STAGES:
        raise ValueError(f"unsupported stage: {stage}")
    return F.concat_ws(
        "/", F.lit(stage), F.lit(schema.dataset), filename_date_text("/"), "object_name"
    )


def upload_quarantine_key() -> Column:
    """Build a per-upload quarantine key for a file rejected before it counted as received.

    Such a file may have no date in its name, or share its name with other uploads.
    """
    name = safe_file_name(F.col("object_name"))
    return F.concat_ws("/", F.lit("quarantined/uploads"), "upload_id", name)


def in_partner_folder(key: Column | str) -> Column:
    """Prefix `key` with the partner directory, making it relative to the stage root."""
    return F.concat(
        F.lit("partner_id="), F.col("partner_id").cast("string"), F.lit("/"), key
    )


def stage_keys(schema: FileSchema) -> dict[str, Column]:
    """Build the `KEY_COLUMNS` expressions; a key is null if the file doesn't reach that stage."""
    is_validated = F.col("status") == "validated"
    is_quarantined = (F.col("status") == "quarantined") & schema.allows_name()
    keys = {stage: stage_key(stage, schema) for stage in STAGES}
    destination = F.when(is_validated, keys["validated"]).when(
        is_quarantined, keys["quarantined"]
    )
    return {
        "landing_key": F.when(F.col("classification") == "new", keys["landing"]),
        "destination_key": destination,
        "archive_key": F.when(is_validated, keys["archived"]),
        "curated_key": F.when(is_validated, keys["curated"]),
    }
