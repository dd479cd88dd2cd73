"""Store events in one table per schema version, and read all versions as a single DataFrame.

Each version's table has exactly the fields that version declares, so a new version never rewrites
existing files. Fields are stored as VARIANT, so their types can differ between versions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.json import as_string
from feedgate.functions.text import cleaned
from feedgate.operators.parsing import parse_json
from feedgate.operators.unions import union_all
from feedgate.plans.partner.events import select_accepted_lines
from feedgate.plans.partner.schemas import select_event_rules
from feedgate.runs import run_concurrently
from feedgate.storage.paths import join_path, list_child_names
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import Table

COMMON_COLUMNS = ["delivery_id", "line_number", "schema_version", "event_id"]


def write_versions(
    deliveries: DataFrame,
    records: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    root: str,
) -> None:
    """Append the accepted events of the given deliveries to their schema version's table.

    Events whose version is not declared in the rules keep only the common columns.
    """
    spark = lines.sparkSession
    # Collect one row per schema version: the driver needs the table schemas to plan the writes.
    fields_by_version = dict(
        select_event_rules(rules)
        .groupBy("schema_version")
        .agg(F.sort_array(F.collect_set("field_name")))
        .collect()
    )
    events = select_accepted_lines(
        lines, records, deliveries.select("delivery_id", "schema_version")
    )
    events = materialize(
        events.select(*COMMON_COLUMNS, "line"), "events", "schema_version"
    )

    def write_version(folder: str, df: DataFrame, field_names: list[str]) -> None:
        members = (
            F.col("members")[name].alias(name)
            for name in field_names
            if name != "event_id"
        )
        parsed = parse_json(df, "line").select(*COMMON_COLUMNS, *members)
        Table(spark, join_path(root, folder)).append_unseen(
            parsed, ["delivery_id", "line_number"]
        )

    version_col = F.col("schema_version")
    run_concurrently(
        spark,
        partial(
            write_version,
            "version_undeclared",
            events.where(~version_col.isin(*fields_by_version)),
            [],
        ),
        *(
            partial(
                write_version,
                f"version_{version}",
                events.where(version_col == version),
                field_names,
            )
            for version, field_names in fields_by_version.items()
        ),
    )


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Union all version tables by column name, filling missing columns with null."""
    tables = (
        Table(spark, join_path(root, folder))
        for folder in list_child_names(spark, root)
    )
    return union_all(table.read() for table in tables if table.exists())


def extract_string_members(events: DataFrame, *names: str) -> DataFrame:
    """Select the common columns and the named members as trimmed strings (null for non-strings)."""
    string_columns = {
        name: cleaned(as_string(F.col(name))) if name in events.columns else F.lit(None)
        for name in names
    }
    return events.select(
        *COMMON_COLUMNS,
        *(column.cast("string").alias(name) for name, column in string_columns.items()),
    )
