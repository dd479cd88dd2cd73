"""Strict JSON parsing of a string column, evaluated once per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.json import MEMBERS_TYPE, truncate_long_numbers
from feedgate.operators.layout import computed_once


def parse_json(df: DataFrame, column: str) -> DataFrame:
    """Add `is_json` and `members`, the name-to-value map of a JSON object (null otherwise).

    Valid JSON is exactly one RFC 8259 value with no duplicate keys in any object. Spark's parser
    ignores trailing content after the first value, so the text is parsed as `[text,hash of text]`:
    the sentinel hash is the second element only if the text was one complete value.
    """
    text = F.col(column)
    sanitized = truncate_long_numbers(text)
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_json = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    members = F.when(is_json, F.try_variant_get("_sealed", "$[0]", MEMBERS_TYPE))
    parsed_df = df.withColumn("_sealed", F.try_parse_json(wrapped)).select(
        *df.columns, is_json.alias("is_json"), members.alias("members")
    )
    return computed_once(parsed_df, "is_json", "members")


def filter_json_objects(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where `column` is a valid JSON object, and add its `members`."""
    return parse_json(df, column).where(F.col("members").isNotNull()).drop("is_json")
