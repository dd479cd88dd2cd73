"""Row-level changes for one source table, as written to Parquet by a replication task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.dedupe import get_first_per_key
from feedgate.sources.landed import SCHEMAS

# Insert, update and delete. Full-load rows have a null operation.
OPERATIONS = ("I", "U", "D")
CHANGE_ORDER = ["dms_timestamp", "change_seq"]


@dataclass(frozen=True)
class SourceTable:
    """A source database table to replicate, with its columns and change file schema."""

    schema_name: str
    table_name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    feed_schema: str = SCHEMAS["cdc_rows"]

    def rows_of(self, feed_df: DataFrame) -> DataFrame:
        """Filter the change feed to this table's rows."""
        in_schema = F.col("schema_name") == self.schema_name
        return feed_df.where(in_schema & (F.col("table_name") == self.table_name))


CUSTOMERS = SourceTable(
    "public", "customers", ("customer_id",), ("email", "updated_at")
)


def select_changes(feed_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the table's changes with `is_deleted`, keeping duplicates; deletes get null values."""
    is_deleted = F.col("op").eqNullSafe("D")
    valid_df = source.rows_of(feed_df).where(_is_known_operation())
    return valid_df.select(
        *source.keys,
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in source.values),
        *CHANGE_ORDER,
    )


def find_unknown_operations(feed_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the table's rows with an unknown operation code, which need manual review."""
    return source.rows_of(feed_df).where(~_is_known_operation())


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a key's latest change first."""
    return [F.desc(name) for name in CHANGE_ORDER]


def drop_deleted_rows(state_df: DataFrame) -> DataFrame:
    """Drop deleted keys from a state DataFrame that holds one change per key."""
    return state_df.where(~F.col("is_deleted")).drop("is_deleted")


def build_current_snapshot(changes_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return a snapshot of the table with all changes applied."""
    return drop_deleted_rows(
        get_first_per_key(changes_df, source.keys, latest_first_order())
    )


def _is_known_operation() -> Column:
    return F.col("op").isNull() | F.col("op").isin(*OPERATIONS)
