"""File exports: sorted, human-readable CSV and lossless copies in data lake formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "json", "orc", "parquet")

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim the values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null marker distinguishes nulls from empty strings. A leading backslash in a string is escaped
# with a second one, so no value can collide with the marker.
_LOSSLESS_CSV_OPTIONS = {**_CSV_OPTIONS, "nullValue": r"\N", "quoteAll": True}


def export_csv(rows: DataFrame, path: str, sort_columns: Sequence[str]) -> DataFrame:
    """Write globally sorted CSV files with headers and return a DataFrame that reads them."""
    rows.orderBy(*sort_columns).write.options(**_CSV_OPTIONS).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS).csv(path)


def write_lossless(rows: DataFrame, path: str, file_format: str) -> None:
    """Write rows in one of `FORMATS` so that they round-trip exactly through `read_lossless`."""
    options = _get_format_options(file_format)
    if file_format == "csv":
        rows = _replace_in_string_columns(rows, r"\A\\", r"\\\\")
    rows.write.format(file_format).options(**options).save(path)


def read_lossless(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_lossless` with the given schema."""
    rows = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_get_format_options(file_format))
        .load(path)
    )
    return (
        _replace_in_string_columns(rows, r"\A\\", "") if file_format == "csv" else rows
    )


def _get_format_options(file_format: str) -> dict:
    if file_format not in FORMATS:
        raise ValueError(f"unsupported format: {file_format}")
    return _LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = (name for name, data_type in rows.dtypes if data_type == "string")
    return rows.withColumns(
        {name: F.regexp_replace(name, pattern, replacement) for name in string_columns}
    )
