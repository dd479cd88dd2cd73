"""Declarative row validation rules, keyed by error code."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error code -> condition that a valid row must satisfy. A null result counts as a failure, so
# missing values can't bypass validation through three-valued logic.
ValidationRules = Mapping[str, Column]


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in input order."""
    # Unlike array_compact, array_remove supports whole-stage code generation.
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def all_failures(rules: ValidationRules) -> Column:
    """Return the error codes of all failed rules, in input order."""
    return matching_condition_names(
        {code: _is_violated(rule) for code, rule in rules.items()}
    )


def first_failure(rules: ValidationRules) -> Column:
    """Return the error code of the first failed rule, or null if all pass."""
    return F.coalesce(
        *(F.when(_is_violated(rule), code) for code, rule in rules.items())
    )


def all_rules_pass(rules: ValidationRules) -> Column:
    """Return true if every rule passes. Never returns null."""
    return ~_is_violated(reduce(operator.and_, rules.values()))


def has_error_code(*codes: str) -> Column:
    """Return true if the row's `error_codes` contains any of the given codes."""
    return reduce(
        operator.or_, (F.array_contains("error_codes", code) for code in codes)
    )


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a small literal map, returning null if it is not found."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def _is_violated(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))
