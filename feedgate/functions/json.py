"""Type-aware accessors for JSON values stored as VARIANT.

A cast can't distinguish the number `5` from the string `"5"`, so each accessor checks the type
first and returns null for a type mismatch or an absent member.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.checks import matching_condition_names, translate
from feedgate.functions.numbers import canonical_number, is_number
from feedgate.functions.text import trimmed

MEMBERS_TYPE = "map<string,variant>"

# Maps the first three letters of a parsed value's Spark type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "VOI": "null",
    "DEC": "number",
    "BIG": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"[-\d][-+.\deE]*+"
_OTHER = r'[^-"\d]++'
# Numbers with an exponent or over 38 digits are parsed as doubles. To preserve precision, the JSON
# is reparsed with each number wrapped in an object, as a string under `_NUMBER_WRAPPER_KEY`.
_INEXACT_NUMBER = r"\d(?:[eE]|[\d.]{38})"
_NUMBER_WRAPPER_KEY = "_number_as_written_"
# The parser rejects numbers with over 1,000 digits across the integer, fraction and exponent parts.
_MAX_CONSECUTIVE_DIGITS = 300


def truncate_long_numbers(text: Column) -> Column:
    """Truncate very long numeric literals so that the parser can validate the JSON.

    These numbers are parsed as doubles either way, so the accessors read them from the raw text.
    """
    bounded_digits = rf"\d{{1,{_MAX_CONSECUTIVE_DIGITS}}}+"
    pattern = (
        rf'\G((?:{_STRING}|[^"\d]++|{bounded_digits}(?!\d))*+{bounded_digits})\d++'
    )
    is_long = F.octet_length(text) > 3 * _MAX_CONSECUTIVE_DIGITS
    return F.when(is_long, F.regexp_replace(text, pattern, "$1")).otherwise(text)


def json_type(value: Column) -> Column:
    """Return the JSON type (array, boolean, null, number, object, string), or SQL null if absent."""
    return translate(F.substring(F.schema_of_variant(value), 1, 3), _JSON_TYPES)


def collect_json_types(value_type: Column) -> Column:
    """Aggregate the distinct JSON types into a sorted array."""
    names = sorted(set(_JSON_TYPES.values()))
    return matching_condition_names(
        {name: F.bool_or(value_type == name) for name in names}
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def get_number_member(name: str, json_col: str) -> Column:
    """Return a number from `members` (parsed from `json_col`) as a full-precision string."""
    value = F.col("members")[name]
    spark_type = F.substring(F.schema_of_variant(value), 1, 3)
    exact_number = F.when(spark_type.isin("BIG", "DEC"), value.try_cast("string"))
    return exact_number.when(
        spark_type == "DOU", _extract_number_literal(name, json_col)
    )


def get_id_member(name: str, json_col: str) -> Column:
    """Return a string or non-zero integer ID from `members` (parsed from `json_col`) as text."""
    value = F.col("members")[name]
    spark_type = F.schema_of_variant(value)
    content = value.try_cast("string")
    needs_literal = spark_type.startswith("DECIMAL") | (spark_type == "DOUBLE")
    number_text = F.when(spark_type == "BIGINT", content).when(
        needs_literal, _extract_number_literal(name, json_col)
    )
    integer_text = F.get(
        F.regexp_extract_all(number_text, F.lit(r"\A-?[1-9]\d*+\z"), 0), 0
    )
    return F.when(spark_type == "STRING", content).otherwise(integer_text)


def as_long(value: Column) -> Column:
    """Return the value of a JSON integer that fits in 64 bits, or null otherwise."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_member_map(value: Column) -> Column:
    """Convert a JSON object to a map from member name to value."""
    return value.try_cast(MEMBERS_TYPE)


def is_missing(value: Column) -> Column:
    """Return true for an absent member, JSON null or a blank string. Never returns null."""
    return (
        value.isNull()
        | F.is_variant_null(value)
        | trimmed(as_string(value)).eqNullSafe("")
    )


def parse_exact_members(json_col: str) -> Column:
    """Reparse a valid object if `members` may have lost numeric precision; otherwise return null.

    Numbers in the returned map are wrapped, so it is only suitable for `serialize_json`.
    """
    needs_reparse = F.col("members").isNotNull() & F.col(json_col).rlike(
        _INEXACT_NUMBER
    )
    return F.when(
        needs_reparse, as_member_map(F.try_parse_json(_wrap_number_literals(json_col)))
    )


def serialize_json(value: Column) -> Column:
    """Serialize a value or member map to JSON, restoring wrapped numbers to their literals."""
    return F.regexp_replace(
        F.to_json(value), rf'\{{"{_NUMBER_WRAPPER_KEY}":"({_NUMBER})"\}}', "$1"
    )


def transform_string_members(
    json_col: str,
    transform_fn: Callable[[Column, Column], Column],
    may_change: Column | bool = True,
) -> Column:
    """Apply `transform_fn(name, content)` to each string member of `json_col` and return JSON text.

    Iterating over members is slow, so use `may_change` to skip rows that would be unchanged.
    """

    def transform_member(name: Column, value: Column) -> Column:
        return F.coalesce(transform_fn(name, as_string(value)).cast("variant"), value)

    members = F.coalesce(parse_exact_members(json_col), "members")
    transformed = F.when(
        F.lit(may_change), F.transform_values(members, transform_member)
    )
    return serialize_json(transformed.otherwise(members))


def canonical_json(value: Column) -> Column:
    """Serialize to canonical JSON, normalizing whitespace, key order and number formatting."""
    tokens = F.regexp_extract_all(
        serialize_json(value), F.lit(f"{_STRING}|{_NUMBER}|{_OTHER}"), 0
    )
    normalized_tokens = F.transform(
        tokens,
        lambda token: F.when(is_number(token), canonical_number(token)).otherwise(
            token
        ),
    )
    return F.array_join(normalized_tokens, "")


def _extract_number_literal(name: str, json_col: str) -> Column:
    return F.get_json_object(
        _wrap_number_literals(json_col), f"$.{name}.{_NUMBER_WRAPPER_KEY}"
    )


def _wrap_number_literals(json_col: str) -> Column:
    pattern = rf"\G((?:{_STRING}|{_OTHER})*+)({_NUMBER})"
    return F.regexp_replace(json_col, pattern, f'$1{{"{_NUMBER_WRAPPER_KEY}":"$2"}}')
