"""Field-level validation against definitions joined from a rule table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.numbers import is_number
from feedgate.functions.text import has_inner_at_sign
from feedgate.functions.times import parse_timestamp

BOOLEAN_STRINGS = ("true", "false")


def field_rule_struct() -> Column:
    """Build the `rule` struct used by the validators from a rule table row."""
    allowed = F.transform("allowed_values", lambda value: F.lower(value)).alias(
        "allowed_values"
    )
    return F.struct("field_type", "required", allowed).alias("rule")


def csv_violation(rule: Column, text: Column) -> Column:
    """Return the error code for a trimmed CSV value, or null if it satisfies the field rule."""
    type_checks = {
        "email": has_inner_at_sign(text),
        "boolean": F.lower(text).isin(*BOOLEAN_STRINGS),
        "timestamp": parse_timestamp(text).isNotNull(),
        "decimal": is_number(text),
    }
    return _violation_reason(rule, text == "", type_checks, text)


def json_violation(rule: Column, value_type: Column, text: Column) -> Column:
    """Return the error code for a JSON member, or null if it satisfies the field rule.

    `value_type` is null for an absent member. For string members, `text` is the trimmed value.
    """
    type_checks = {
        "string": value_type == "string",
        "email": has_inner_at_sign(text),
        "boolean": value_type == "boolean",
        "timestamp": parse_timestamp(text).isNotNull(),
        "decimal": value_type == "number",
        "object": value_type == "object",
    }
    is_missing = value_type.isNull() | (value_type == "null") | text.eqNullSafe("")
    return _violation_reason(rule, is_missing, type_checks, text)


def _violation_reason(
    rule: Column, is_missing: Column, type_checks: dict[str, Column], text: Column
) -> Column:
    type_results = (
        F.when(rule["field_type"] == name, check.eqNullSafe(True))
        for name, check in type_checks.items()
    )
    is_allowed = F.array_position(rule["allowed_values"], F.lower(text)) > 0
    return (
        F.when(is_missing, F.when(rule["required"], "required_value_missing"))
        .when(~F.coalesce(*type_results), "invalid_type")
        .when(~is_allowed, "value_not_allowed")
    )
