"""Bulk-load order exports into the typed raw table. Each file is loaded or rejected in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.checks import first_failure
from feedgate.functions.csv import split_csv_fields, get_csv_value
from feedgate.functions.numbers import parse_decimal
from feedgate.functions.text import null_if_empty
from feedgate.functions.times import parse_date
from feedgate.operators.joins import lookup
from feedgate.operators.layout import computed_once
from feedgate.runs import Run
from feedgate.sources.feeds import read_warehouse_exports
from feedgate.storage.catalog import ensure_schema, ensure_table
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Table

RAW_ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_date date, amount decimal(18,2)"
)
EXPORT_FIELDS = ("order_id", "customer_id", "order_date", "amount")
MAX_ID_BYTES = 50


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, setting `reason` on those that fail schema validation.

    Header lines and empty lines are skipped. Values aren't trimmed, and empty fields become null.
    """
    fields = F.col("fields")
    raw = (
        lines.where((F.col("line_number") != 1) & (F.col("line") != ""))
        .withColumn("fields", split_csv_fields(F.col("line")))
        .withColumns(
            {
                name: null_if_empty(get_csv_value(fields, i))
                for i, name in enumerate(EXPORT_FIELDS)
            }
        )
    )
    order_date = parse_date(F.col("order_date"))
    amount = parse_decimal(F.col("amount"))
    id_bytes = F.greatest(
        F.octet_length("order_id"), F.octet_length("customer_id"), F.lit(0)
    )
    reason = first_failure(
        {
            "broken_quoting": fields.isNotNull(),
            "wrong_field_count": F.size(fields) == len(EXPORT_FIELDS),
            "id_too_long": id_bytes <= MAX_ID_BYTES,
            "invalid_date": F.col("order_date").isNull() | order_date.isNotNull(),
            "invalid_amount": F.col("amount").isNull() | amount.isNotNull(),
        }
    )
    typed = raw.withColumns(
        {"reason": reason, "order_date": order_date, "amount": amount}
    )
    return typed.select("source_file", "line_number", *EXPORT_FIELDS, "reason")


def load_exports(
    spark: SparkSession, input_path: str, warehouse_dir: str, raw_schema: str = "raw"
) -> DataFrame:
    """Append valid export files to `RAW_SCHEMA.orders`, creating the schema and table if needed.

    All valid files are loaded in a single write. Return the rejected files with their first invalid
    line and its reason; these rows are also appended to `refused_files`, next to the orders table.
    """
    location = join_path(warehouse_dir, raw_schema)
    table = f"{raw_schema}.orders"
    ensure_schema(spark, raw_schema, location)
    ensure_table(
        spark,
        table,
        StructType.fromDDL(RAW_ORDERS_SCHEMA),
        join_path(location, "orders"),
    )

    records = parse_exports(read_warehouse_exports(spark, input_path))
    invalid_records = computed_once(records, "reason").dropna(subset="reason")
    rejected = invalid_records.groupBy("source_file").agg(
        F.min("line_number").alias("first_bad_line"),
        F.min_by("reason", "line_number").alias("reason"),
        F.count("*").alias("bad_lines"),
    )
    rejected = Table(spark, join_path(location, "refused_files")).append(
        Run().stamp(rejected)
    )
    accepted_records = lookup(
        records, rejected.select("source_file"), ["source_file"], "left_anti"
    )
    accepted_records.select(*EXPORT_FIELDS).write.insertInto(table)
    return rejected
