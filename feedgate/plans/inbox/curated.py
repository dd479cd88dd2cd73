"""Curated tables from validated customer files: all records and the latest per partner customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.text import null_if_empty
from feedgate.functions.times import parse_timestamp
from feedgate.operators.csv_blocks import select_file_contents
from feedgate.plans.inbox.content import FILE_KEY, parse_data_records
from feedgate.plans.inbox.decisions import PARTNER_FILE, validate_deliveries
from feedgate.plans.inbox.file_schema import CUSTOMER_FILES, delivery_date
from feedgate.runs import Run
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import UpsertTable, Table


def select_validated_files(objects_df: DataFrame) -> DataFrame:
    """Select `partner_id`, `object_name` and `content` for customer files that pass validation."""
    validated_df = validate_deliveries(objects_df, CUSTOMER_FILES).outcomes.where(
        F.col("status") == "validated"
    )
    keys_df = materialize(validated_df.select(*FILE_KEY), "validated_files")
    return select_file_contents(
        objects_df.join(keys_df, FILE_KEY, "left_semi"), *PARTNER_FILE
    )


def build_curated_records(files_df: DataFrame) -> DataFrame:
    """Parse validated files into normalized, typed records with source file and record number."""
    dated_df = select_file_contents(
        files_df, *PARTNER_FILE, delivery_date().alias("delivery_date")
    )
    return parse_data_records(dated_df, CUSTOMER_FILES).select(
        *PARTNER_FILE,
        "record_number",
        "delivery_date",
        "customer_id",
        F.lower("email").alias("email"),
        null_if_empty("country").alias("country"),
        (F.lower("consent") == "true").alias("consent"),
        parse_timestamp(F.col("updated_at")).alias("updated_at"),
    )


def get_curated_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all curated records, each tagged with the `load_id` that wrote it."""
    return Table(spark, path, partition_by="delivery_date")


def load_curated(files_df: DataFrame, path: str, load_id: str) -> DataFrame:
    """Append records from validated files that are not yet loaded, and return the full table."""
    table = get_curated_table(files_df.sparkSession, path)
    if table.exists():
        files_df = files_df.join(
            table.read().select(*PARTNER_FILE).distinct(), PARTNER_FILE, "left_anti"
        )
    table.append(build_curated_records(files_df).withColumn("load_id", F.lit(load_id)))
    return table.read()


class CustomerLists:
    """Stores the latest record per partner and customer, and tracks which files are merged."""

    def __init__(self, spark: SparkSession, root: str):
        self.customers = UpsertTable(
            spark,
            join_path(root, "customers"),
            keys=["partner_id", "customer_id"],
            precedence=[
                F.desc("updated_at"),
                F.desc("object_name"),
                F.desc("record_number"),
            ],
        )
        self.merged_files = Table(spark, join_path(root, "merged_files"))

    def merge(self, files_df: DataFrame, through: date | None = None) -> None:
        """Upsert records from unmerged validated files, optionally those dated up to `through`.

        Files are marked as merged after their records are written. If a run fails in between, they
        are merged again, which is safe because the upsert is idempotent.
        """
        if through:
            files_df = files_df.where(delivery_date() <= through)
        if self.merged_files.exists():
            files_df = files_df.join(
                self.merged_files.read(), PARTNER_FILE, "left_anti"
            )
        self.customers.upsert(build_curated_records(files_df).drop("delivery_date"))
        self.merged_files.append(Run().stamp(files_df.select(*PARTNER_FILE).distinct()))

    def read(self) -> DataFrame:
        """Return the latest record per partner and customer, with its source file name."""
        return self.customers.read().select(
            "partner_id", *CUSTOMER_FILES.columns, "object_name"
        )
