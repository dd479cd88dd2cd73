"""Read partner-uploaded objects from upload folders or a landed table.

Both inbox types expose a metadata-only `listing`, read selected objects into a DataFrame of files
(see `operators.csv_blocks`), and copy objects that have already been read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.landed import is_landed, read_landed
from feedgate.storage.objects import (
    copy_objects,
    list_objects,
    read_objects,
    repartition_for_io,
    write_objects,
)
from feedgate.storage.scratch import materialize

_OBJECT_KEY_COLUMNS = ["upload_id", "object_name"]
_UPLOAD_PATH_PATTERN = r"(?s)\Apartner_id=(\d+)/upload_id=(\d+)/(.+)\z"


class FolderInbox:
    """Inbox backed by `partner_id=P/upload_id=U` folders under a root. Files may be any size."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        uploads_df = list_objects(spark, root, depth=2).where(
            F.col("key").rlike(_UPLOAD_PATH_PATTERN)
        )
        partner_id, upload_id, object_name = (
            F.regexp_extract("key", _UPLOAD_PATH_PATTERN, group) for group in (1, 2, 3)
        )
        listing_df = uploads_df.select(
            upload_id.cast("bigint").alias("upload_id"),
            partner_id.cast("bigint").alias("partner_id"),
            object_name.alias("object_name"),
            F.col("modified_at").alias("arrived_at"),
            "size_bytes",
            "key",
        )
        self.listing = materialize(listing_df, "listing")

    def read(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Snapshot the objects selected from the listing (all by default), split into blocks.

        Partners may still be uploading, so all validation runs against this snapshot.
        """
        keys_df = (self.listing if selected_df is None else selected_df).drop(
            "size_bytes"
        )
        return materialize(
            read_objects(keys_df, self.root).dropna(subset="content"), "inbox"
        )

    def copy(self, objects_df: DataFrame, plan_df: DataFrame, root: str) -> None:
        """Copy objects to their `keys` in the plan, failing if any changed since being read."""
        sources_df = objects_df.dropna(subset="sha256").select(
            *_OBJECT_KEY_COLUMNS, "key", "sha256"
        )
        copy_objects(sources_df.join(plan_df, _OBJECT_KEY_COLUMNS), self.root, root)


class LandedInbox:
    """Inbox backed by a landed table with one row per object."""

    def __init__(self, spark: SparkSession, path: str):
        self.objects = read_landed(spark, path, "inbox_objects")
        null_size = F.lit(None).cast("bigint")
        self.listing = self.objects.drop("content").withColumn("size_bytes", null_size)

    def read(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return the objects selected from the listing (all by default) with their content."""
        if selected_df is None:
            return self.objects
        return self.objects.join(
            materialize(selected_df, "wanted"), _OBJECT_KEY_COLUMNS, "left_semi"
        )

    def copy(self, objects_df: DataFrame, plan_df: DataFrame, root: str) -> None:
        """Write objects to their `keys` in the plan."""
        # A sort-merge join preserves the partitioning, so the content is shuffled only once.
        write_objects(
            repartition_for_io(objects_df, *_OBJECT_KEY_COLUMNS).join(
                plan_df.hint("merge"), _OBJECT_KEY_COLUMNS
            ),
            root,
        )


def open_inbox(spark: SparkSession, path: str) -> FolderInbox | LandedInbox:
    """Open a point-in-time view of the inbox at `path`."""
    return LandedInbox(spark, path) if is_landed(path) else FolderInbox(spark, path)
