"""Content validation for delivered files: encoding, CSV structure and field values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.checks import all_failures, first_failure
from feedgate.functions.csv import split_csv_fields, get_csv_value, parse_csv_values
from feedgate.functions.field_rules import (
    BOOLEAN_STRINGS,
    field_rule_struct,
    csv_violation,
)
from feedgate.functions.text import has_inner_at_sign, trimmed
from feedgate.functions.times import parse_timestamp
from feedgate.operators.csv_blocks import (
    select_file_contents,
    explode_records,
    file_key_columns,
    is_split_into_blocks,
    split_into_record_batches,
)
from feedgate.operators.joins import join_rules
from feedgate.operators.layout import computed_once
from feedgate.plans.inbox.file_schema import CHECKSUM_SUFFIX, MARKER_SUFFIX, FileSchema

FILE_KEY = ["upload_id", "object_name"]
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def is_data_file() -> Column:
    """Return a predicate that is true for objects other than sidecar files."""
    name = F.col("object_name")
    return ~name.endswith(CHECKSUM_SUFFIX) & ~name.endswith(MARKER_SUFFIX)


def select_data_files(objects_df: DataFrame) -> DataFrame:
    """Select the key and content of each data file, excluding sidecars."""
    return select_file_contents(objects_df.where(is_data_file()), *FILE_KEY)


def split_records(files_df: DataFrame, schema: FileSchema) -> DataFrame:
    """Split files into one row per CSV record, with trimmed values, any `fault` and the `header`.

    Record 1 is the header and is emitted for every file. A file with invalid UTF-8 or an unexpected
    header yields no further rows. Other input columns are preserved.
    """
    header_pattern = ",".join(
        rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.columns
    )
    fields = F.col("fields")
    file_error = first_failure(
        {
            "invalid_encoding": F.col("is_utf8"),
            "invalid_columns": F.col("header").rlike(rf"\A{header_pattern}\z"),
        }
    )
    row_error = first_failure({"malformed_row": F.size(fields) == len(schema.columns)})
    batches_df = split_into_record_batches(files_df).withColumn(
        "file_fault", file_error
    )
    return (
        explode_records(batches_df, F.col("file_fault").isNull())
        .withColumn("fields", split_csv_fields(F.col("record")))
        .select(
            *file_key_columns(files_df),
            "record_number",
            "header",
            F.coalesce("file_fault", row_error).alias("fault"),
            *(
                trimmed(get_csv_value(fields, index)).alias(name)
                for index, name in enumerate(schema.columns)
            ),
        )
    )


def parse_data_records(files_df: DataFrame, schema: FileSchema) -> DataFrame:
    """Return the well-formed data records from `split_records`."""
    records_df = computed_once(split_records(files_df, schema).drop("header"), "fault")
    return records_df.where(_is_data_record()).drop("fault")


def record_errors(schema: FileSchema) -> Column:
    """Return a `split_records` row's errors as `field:reason`; structural errors have no field."""
    checks = {
        ("customer_id", "required_value_missing"): F.col("customer_id") != "",
        ("email", "invalid_email"): has_inner_at_sign(F.col("email")),
        ("consent", "invalid_boolean"): F.lower("consent").isin(*BOOLEAN_STRINGS),
        ("updated_at", "invalid_timestamp"): parse_timestamp(
            F.col("updated_at")
        ).isNotNull(),
    }
    field_errors = all_failures(
        {
            ":".join(error): rule
            for error, rule in checks.items()
            if error[0] in schema.columns
        }
    )
    structural_errors = F.array_remove(
        F.array(F.concat_ws(":", F.lit(""), "fault")), ""
    )
    return F.when(_is_data_record(), field_errors).otherwise(structural_errors)


def find_row_errors(objects_df: DataFrame, schema: FileSchema) -> DataFrame:
    """Return all structural and field errors in each data file, regardless of name or sidecars.

    Header errors also list the `expected` and `actual` column names; `actual` is empty if the
    header can't be parsed.
    """
    header_cols = {
        "expected": F.lit(list(schema.columns)),
        "actual": F.coalesce(parse_csv_values(F.col("header")), F.array()),
    }
    field, reason = (F.split_part("error", F.lit(":"), F.lit(part)) for part in (1, 2))
    return (
        split_records(select_data_files(objects_df), schema)
        .withColumn("error", F.explode(record_errors(schema)))
        .select(
            *FILE_KEY,
            "record_number",
            field.alias("field"),
            reason.alias("reason"),
            *(
                F.when(reason == "invalid_columns", header_cols[name]).alias(name)
                for name in header_cols
            ),
        )
    )


def find_rule_violations(
    records_df: DataFrame, schema: FileSchema, rules_df: DataFrame
) -> DataFrame:
    """Return one row per value from `parse_data_records` that violates its field's rule."""
    id_cols = [name for name in records_df.columns if name not in schema.columns]
    reason = csv_violation(F.col("rule"), F.col("value")).alias("reason")
    results_df = (
        records_df.unpivot(id_cols, list(schema.columns), "field_name", "value")
        .transform(
            join_rules, rules_df.select("field_name", field_rule_struct()), "field_name"
        )
        .select(*id_cols, "field_name", reason)
    )
    return computed_once(results_df, "reason").where(F.col("reason").isNotNull())


def check_encoding(objects_df: DataFrame) -> DataFrame:
    """Report each data file's line count, invalid UTF-8 lines and whether it has a BOM."""
    # Latin-1 maps bytes to characters one to one, so string functions can safely split any bytes.
    octets = F.col("octets")
    bad_lines = F.col("bad_lines")
    newline_count = F.octet_length(octets) - F.octet_length(
        F.replace(octets, F.lit("\n"))
    )
    has_unterminated_line = (octets != "") & ~octets.endswith("\n")
    line_numbers_if_bad = F.transform(
        F.split(octets, "\n"),
        lambda line, index: F.when(~_is_utf8(F.encode(line, "ISO-8859-1")), index + 1),
    )
    is_all_utf8 = _is_utf8(F.col("content"))
    bad_line_numbers = F.when(is_all_utf8, F.array()).otherwise(
        F.array_compact(line_numbers_if_bad)
    )
    files_df = select_data_files(objects_df)
    stats_df = (
        files_df.withColumn("octets", F.decode("content", "ISO-8859-1"))
        .withColumn("bad_lines", bad_line_numbers)
        .select(
            *files_df.drop("content").columns,
            (newline_count + has_unterminated_line.cast("bigint")).alias("line_count"),
            F.size(bad_lines).cast("bigint").alias("bad_line_count"),
            F.array_min(bad_lines).cast("bigint").alias("first_bad_line"),
            (F.size(bad_lines) == 0).alias("valid_utf8"),
            (F.substring("content", 1, 3) == F.lit(_BYTE_ORDER_MARK)).alias("has_bom"),
        )
    )
    return (
        _aggregate_block_stats(stats_df) if is_split_into_blocks(files_df) else stats_df
    )


def _aggregate_block_stats(stats_df: DataFrame) -> DataFrame:
    line_count = F.col("line_count")
    line_offset = (
        F.sum(line_count).over(Window.partitionBy(*FILE_KEY).orderBy("block"))
        - line_count
    )
    return (
        stats_df.withColumn("first_bad_line", F.col("first_bad_line") + line_offset)
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum("bad_line_count").alias("bad_line_count"),
            F.min("first_bad_line").alias("first_bad_line"),
            F.bool_and("valid_utf8").alias("valid_utf8"),
            F.min_by("has_bom", "block").alias("has_bom"),
        )
    )


def _is_data_record() -> Column:
    return (F.col("record_number") > 1) & F.col("fault").isNull()


def _is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))
