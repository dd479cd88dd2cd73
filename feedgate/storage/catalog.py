"""Register Parquet folders as external tables in the session catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgate.storage.paths import qualify_path, make_folder


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it doesn't exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} {_location_clause(spark, location)}"
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
) -> None:
    """Create an external Parquet table if it doesn't exist."""
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    make_folder(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({columns_ddl}) "
        f"USING parquet {partition_clause} {_location_clause(spark, location)}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Create or replace an external table at `location` and return it. Data files are unchanged."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is no external table, so replacing it would delete its files"
            )
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")
    ensure_table(spark, name, schema, location, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.names)


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_clause(spark: SparkSession, location: str) -> str:
    # Qualify the path, as the catalog resolves relative paths against its warehouse directory.
    escaped_path = (
        qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
