"""Read CSV files using each file's own header, without silently dropping files or records.

Reordered, missing and extra columns are supported. Unreadable files are reported and don't affect
other files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.checks import first_failure
from feedgate.functions.csv import parse_csv_values
from feedgate.functions.text import null_if_empty
from feedgate.operators.csv_blocks import (
    select_file_contents,
    explode_records,
    file_key_columns,
    split_into_record_batches,
)
from feedgate.operators.layout import computed_once
from feedgate.sources.text_files import read_line_blocks
from feedgate.storage.objects import list_objects, read_objects
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.scratch import materialize, save

STATUS_READABLE = "readable"
EXTRA_FIELDS_COLUMN = "extra_columns"


class CsvFeed(NamedTuple):
    """Parsed CSV `records` and per-file metadata in `files`, which is None for landed tables.

    Each row of `files` has a `status` and `missing_columns`, the expected names its header lacks.
    """

    records: DataFrame
    files: DataFrame | None = None

    def write_faults(self, output_dir: str) -> None:
        """Report files that are unreadable or missing columns as JSON Lines in `_file_faults`."""
        if self.files is not None:
            has_errors = (F.col("status") != STATUS_READABLE) | (
                F.size("missing_columns") > 0
            )
            self.files.where(has_errors).write.json(
                join_path(output_dir, "_file_faults")
            )


def extra_columns(records: DataFrame) -> list[str]:
    """Return `[EXTRA_FIELDS_COLUMN]` if `records` has that column, otherwise an empty list."""
    return [EXTRA_FIELDS_COLUMN] if EXTRA_FIELDS_COLUMN in records.columns else []


def read_csv_feed(spark: SparkSession, path: str, fields: Sequence[str]) -> CsvFeed:
    """Read a file, directory or glob with `parse_csv_feed`, keyed by `file_path`."""
    return parse_csv_feed(read_line_blocks(spark, path), fields)


def parse_csv_feed(files: DataFrame, fields: Sequence[str]) -> CsvFeed:
    """Parse readable files into records with `fields` as strings and `line_number` starting at 2.

    Missing or empty fields become null. Values beyond the header's width are merged into the last
    column, so an unquoted `12,50` reaches validation intact instead of being truncated to 12. If
    any file has unexpected columns, they are kept in the `extra_columns` map.
    """
    batches = _record_runs_with_header(files)
    names = F.col("names")
    values = F.col("values")
    expected_names = F.lit(list(fields))
    headers = batches.where(F.col("records_before") == 0).select(
        *file_key_columns(files),
        "status",
        F.array_except(expected_names, names).alias("missing_columns"),
        F.array_except(names, expected_names).alias(EXTRA_FIELDS_COLUMN),
    )
    headers = materialize(headers, "headers")

    last_value = F.array_join(F.slice(values, F.size(names), F.size(values)), ",")
    merged_values = F.array_append(F.slice(values, 1, F.size(names) - 1), last_value)
    records = _explode_records(batches).where(F.col("record_number") > 1)
    records = records.withColumn(
        "values",
        F.when(F.size(values) > F.size(names), merged_values).otherwise(values),
    )
    columns = [null_if_empty(_get_field_value(name)).alias(name) for name in fields]
    if not headers.where(F.size(EXTRA_FIELDS_COLUMN) > 0).isEmpty():
        columns.append(
            F.map_from_entries(_extra_fields(fields)).alias(EXTRA_FIELDS_COLUMN)
        )
    line_number = F.col("record_number").alias("line_number")
    return CsvFeed(
        records.select(*file_key_columns(files), line_number, *columns), headers
    )


def load_csv_folder(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    output_dir: str,
    depth: int = 2,
) -> DataFrame:
    """Run `load_csv_files` on all files up to `depth` levels deep, with relative paths as `key`."""
    files = read_objects(list_objects(spark, input_dir, depth).select("key"), input_dir)
    return load_csv_files(
        materialize(select_file_contents(files, "key"), "files"), columns, output_dir
    )


def load_csv_files(
    files: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish the files' records as a single Parquet table of raw strings, and return it.

    Record 1 holds the file-level `status`: invalid_encoding, broken_quoting, no_header,
    repeated_column or readable. Only readable files have data records, whose status is short,
    complete or long. Data records contain the requested `columns` (null if missing), with any other
    fields in `extra_names` and `extra_values`. Fields beyond the header's width have empty names.
    """
    size_diff = F.size("values") - F.size("names")
    row_status = (
        F.when(size_diff < 0, "short").when(size_diff > 0, "long").otherwise("complete")
    )
    status = F.when(F.col("record_number") > 1, row_status).otherwise(F.col("status"))
    records = _explode_records(_record_runs_with_header(files)).withColumns(
        {"status": status, "other": _extra_fields(columns)}
    )
    table = records.select(
        *file_key_columns(files),
        "record_number",
        "status",
        *(_get_field_value(name).alias(name) for name in columns),
        F.col("other.name").alias("extra_names"),
        F.col("other.value").alias("extra_values"),
    )
    with new_release(files.sparkSession, output_dir) as release:
        return save(table, release)


def _record_runs_with_header(files: DataFrame) -> DataFrame:
    """Split files into record batches with the file `status` and, if readable, header `names`."""
    names = parse_csv_values(F.col("header"))
    error = first_failure(
        {
            "invalid_encoding": F.col("is_utf8"),
            "broken_quoting": F.col("is_well_quoted"),
            "no_header": F.col("header").isNotNull(),
            "repeated_column": F.array_distinct(names) == names,
        }
    )
    batches = split_into_record_batches(files).withColumn(
        "status", F.coalesce(error, F.lit(STATUS_READABLE))
    )
    return batches.withColumn(
        "names", F.when(F.col("status") == STATUS_READABLE, names)
    )


def _explode_records(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, parsing `values` for non-header records."""
    records = explode_records(batches, F.col("status") == STATUS_READABLE)
    values = F.when(F.col("record_number") > 1, parse_csv_values(F.col("record")))
    return computed_once(records.withColumn("values", values), "values")


def _get_field_value(name: str) -> Column:
    return F.get("values", F.array_position("names", name).cast("int") - 1)


def _extra_fields(expected: Sequence[str]) -> Column:
    def to_entry(value: Column, index: Column) -> Column:
        name = F.coalesce(F.get("names", index), F.lit(""))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.filter(
        F.transform("values", to_entry), lambda field: ~field["name"].isin(*expected)
    )
