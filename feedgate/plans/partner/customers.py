"""Normalise and validate customer records, keeping every rejection reason."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import all_failures, all_rules_pass
from feedgate.functions.numbers import is_negative, is_number
from feedgate.functions.text import cleaned, is_full_email
from feedgate.functions.times import parse_timestamp
from feedgate.operators.dedupe import flag_duplicates
from feedgate.operators.layout import computed_once
from feedgate.sources.landed import CUSTOMER_FIELDS

# Allowed values agreed with partners.
COUNTRY_CODES = ("DK", "SE", "NO", "DE", "GB", "FR", "NL", "IT")
STATUSES = ("active", "inactive")
CONSENT_VALUES = ("true", "false")

LOWER_CASE_FIELDS = ("email", "status", "marketing_consent")
CUSTOMER_KEY = ["delivery_id", "customer_id"]


def normalise_customers(records: DataFrame) -> DataFrame:
    """Trim all fields, convert blanks to null and lowercase the case-insensitive fields."""
    return records.withColumns(_normalised_fields())


def judge_customers(records: DataFrame) -> DataFrame:
    """Normalise and validate records, adding `is_repeat`, `error_codes`, `accepted` and `received`.

    Within a delivery, every occurrence of an id after the first is a duplicate, even if the first
    is rejected. `received` holds the original field values.
    """
    normalised = normalise_customers(
        records.withColumn("received", F.struct(*CUSTOMER_FIELDS))
    )
    return with_validation_result(
        flag_duplicates(normalised, CUSTOMER_KEY, F.col("line_number"))
    )


def with_validation_result(normalised: DataFrame) -> DataFrame:
    """Add `error_codes` and `accepted` to normalised records that have `is_repeat`."""
    return normalised.withColumns(_validation_columns())


def select_accepted_customers(records: DataFrame, *fields: str) -> DataFrame:
    """Return the key columns and the given normalised fields of the accepted records.

    Only the first occurrence of an id can be accepted, so a single aggregation replaces the join
    that flags duplicates in `judge_customers`.
    """
    candidates = normalise_customers(records.withColumn("is_repeat", F.lit(False)))
    candidates = candidates.withColumn("is_sound", _validation_columns()["accepted"])
    first_values = (
        F.min_by(name, "line_number").alias(name) for name in ("is_sound", *fields)
    )
    return (
        candidates.groupBy(*CUSTOMER_KEY)
        .agg(*first_values)
        .where("is_sound")
        .drop("is_sound")
    )


def select_rejected_customers(records: DataFrame) -> DataFrame:
    """Return the rows from `judge_customers` that have at least one error code."""
    return computed_once(judge_customers(records), "error_codes").where(
        F.size("error_codes") > 0
    )


def customer_json(*extra_fields: str) -> Column:
    """Serialise a normalised record to a JSON object, with blank fields as empty strings."""
    fields = (F.coalesce(name, F.lit("")).alias(name) for name in CUSTOMER_FIELDS)
    return F.to_json(F.struct(*fields, *extra_fields))


@cache
def _normalised_fields() -> dict[str, Column]:
    return {
        name: F.lower(cleaned(name)) if name in LOWER_CASE_FIELDS else cleaned(name)
        for name in CUSTOMER_FIELDS
    }


@cache
def _validation_columns() -> dict[str, Column]:
    rules = {
        "MISSING_CUSTOMER_ID": F.col("customer_id").isNotNull(),
        "DUPLICATE_CUSTOMER_ID": ~F.col("is_repeat"),
        "INVALID_EMAIL": is_full_email(F.col("email")),
        "INVALID_COUNTRY_CODE": F.col("country_code").isin(*COUNTRY_CODES),
        "INVALID_STATUS": F.col("status").isin(*STATUSES),
        "INVALID_MARKETING_CONSENT": F.col("marketing_consent").isin(*CONSENT_VALUES),
        "INVALID_SIGNUP_TIMESTAMP": parse_timestamp(
            F.col("signup_timestamp")
        ).isNotNull(),
        "INVALID_LIFETIME_VALUE": is_number(F.col("lifetime_value")),
        "NEGATIVE_LIFETIME_VALUE": ~is_negative(F.col("lifetime_value")),
    }
    return {"error_codes": all_failures(rules), "accepted": all_rules_pass(rules)}
