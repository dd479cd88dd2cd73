"""Schema and naming conventions for delivered files."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import parse_date
from feedgate.storage.paths import read_text

CHECKSUM_SUFFIX = ".sha256"
MARKER_SUFFIX = ".complete"


@dataclass(frozen=True)
class FileSchema:
    """The dataset, file name pattern and header of a feed. File names include a `YYYYMMDD` date."""

    dataset: str
    filename_pattern: str
    columns: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FileSchema":
        """Read a JSON document with `dataset`, `filename_pattern` and `required_columns`."""
        config = json.loads(read_text(spark, path))
        columns = tuple(config["required_columns"])
        return cls(config["dataset"], config["filename_pattern"], columns)

    def allows_name(self) -> Column:
        """Check whether `object_name` fully matches the file name pattern."""
        return F.col("object_name").rlike(rf"\A(?:{self.filename_pattern})\z")


# The file name pattern and header required by the customer feed's data contract.
CUSTOMER_FILES = FileSchema(
    dataset="customers",
    filename_pattern=r"customers_[0-9]{8}_batch[0-9]{3}\.csv",
    columns=("customer_id", "email", "country", "consent", "updated_at"),
)


def load_field_rules(spark: SparkSession, path: str) -> DataFrame:
    """Load field rules from a schema document's `columns`, for feeds without a rules table."""
    columns = json.loads(read_text(spark, path))["columns"]
    return spark.createDataFrame(
        [
            (
                name,
                rule["type"],
                rule.get("required", False),
                rule.get("allowed_values"),
            )
            for name, rule in columns.items()
        ],
        "field_name string, field_type string, required boolean, allowed_values array<string>",
    )


def filename_date_text(separator: str) -> Column:
    """Concatenate the year, month and day digits of `object_name` without validating the date."""
    parts = (
        F.regexp_extract("object_name", r"(\d{4})(\d\d)(\d\d)", group)
        for group in (1, 2, 3)
    )
    return F.concat_ws(separator, *parts)


def delivery_date() -> Column:
    """Parse the date in `object_name`, returning null if it is missing or invalid."""
    return parse_date(filename_date_text("-"))
