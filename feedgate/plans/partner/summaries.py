"""Standard data quality reports for a delivery's accepted and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import translate
from feedgate.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exact_mean,
    exact_sum,
    parse_wide_decimal,
)
from feedgate.operators.unions import union_with_label
from feedgate.plans.partner.customers import CUSTOMER_KEY
from feedgate.plans.partner.events import is_purchase

# Reason code -> (standard rejection category, record-level rule ID).
CUSTOMER_CODES = {
    "MISSING_CUSTOMER_ID": ("MISSING_REQUIRED_FIELD", "C001"),
    "DUPLICATE_CUSTOMER_ID": ("DUPLICATE_RECORD", "C002"),
    "INVALID_EMAIL": ("INVALID_FORMAT", "C003"),
    "INVALID_COUNTRY_CODE": ("UNKNOWN_ENUM_VALUE", "none"),
    "INVALID_STATUS": ("UNKNOWN_ENUM_VALUE", "none"),
    "INVALID_MARKETING_CONSENT": ("UNKNOWN_ENUM_VALUE", "none"),
    "INVALID_SIGNUP_TIMESTAMP": ("INVALID_FORMAT", "C004"),
    "INVALID_LIFETIME_VALUE": ("INVALID_FORMAT", "none"),
    "NEGATIVE_LIFETIME_VALUE": ("OTHER", "C005"),
}
EVENT_CODES = {
    "MALFORMED_JSON": ("INVALID_FORMAT", "E001"),
    "EVENT_NOT_AN_OBJECT": ("SCHEMA_MISMATCH", "none"),
    "MISSING_EVENT_ID": ("MISSING_REQUIRED_FIELD", "E002"),
    "DUPLICATE_EVENT_ID": ("DUPLICATE_RECORD", "E002"),
    "MISSING_EVENT_CUSTOMER_ID": ("MISSING_REQUIRED_FIELD", "E003"),
    "ORPHAN_CUSTOMER_ID": ("OTHER", "E003"),
    "INVALID_EVENT_TYPE": ("UNKNOWN_ENUM_VALUE", "none"),
    "INVALID_EVENT_TIMESTAMP": ("INVALID_FORMAT", "E004"),
    "INVALID_EVENT_SOURCE": ("UNKNOWN_ENUM_VALUE", "none"),
    "INVALID_PURCHASE_AMOUNT": ("INVALID_FORMAT", "E005"),
    "NEGATIVE_PURCHASE_AMOUNT": ("OTHER", "E005"),
}
CODE_CATALOGUE = CUSTOMER_CODES | EVENT_CODES


def union_datasets(customers: DataFrame, events: DataFrame, *columns: str) -> DataFrame:
    """Union customers and events with a `dataset` label, keeping `columns` (default: all)."""
    if columns:
        customers = customers.select(*columns)
        events = events.select(*columns)
    return union_with_label("dataset", {"customers": customers, "events": events})


def summarise_countries(customers: DataFrame) -> DataFrame:
    """Aggregate accepted customer counts and lifetime value by delivery and country."""
    lifetime_value = F.col("value")
    return (
        customers.withColumn("value", parse_wide_decimal(F.col("lifetime_value")))
        .groupBy("delivery_id", "country_code")
        .agg(
            F.count("*").alias("customer_count"),
            exact_mean(lifetime_value).alias("average_lifetime_value"),
            exact_sum(lifetime_value).alias("total_lifetime_value"),
        )
    )


def summarise_event_types(events: DataFrame) -> DataFrame:
    """Aggregate accepted event counts, distinct customers and spend by delivery and event type."""
    return (
        _with_spend_column(events)
        .groupBy("delivery_id", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            exact_sum(F.col("spend")).alias("purchase_amount"),
        )
    )


def summarise_activity(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate events, purchases and spend per accepted customer, including those with no events.

    Events are pre-aggregated to one row per customer, so hot keys don't skew the join.
    """
    activity = (
        _with_spend_column(events)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_purchase()).alias("purchase_count"),
            exact_sum(F.col("spend")).alias("purchase_amount"),
        )
    )
    no_events = F.col("event_count").isNull()
    spend = F.when(no_events, F.lit(0).cast(MONEY_TOTAL_TYPE)).otherwise(
        F.col("purchase_amount")
    )
    return (
        customers.select(*CUSTOMER_KEY, "country_code")
        .join(activity, CUSTOMER_KEY, "left")
        .withColumn("purchase_amount", spend)
        .fillna(0, ["event_count", "purchase_count"])
    )


def summarise_reasons(validation_results: DataFrame) -> DataFrame:
    """Count records by delivery, `dataset` and reason code; a record counts under all its codes."""
    return (
        validation_results.select(
            "delivery_id", "dataset", F.explode("error_codes").alias("rejection_reason")
        )
        .groupBy("delivery_id", "dataset", "rejection_reason")
        .agg(F.count("*").alias("rejection_count"))
    )


def summarise_categories(validation_results: DataFrame) -> DataFrame:
    """Count records and deliveries by `dataset`, category and rule; each counts once per group."""
    groups = {code: "/".join(group) for code, group in CODE_CATALOGUE.items()}
    row_groups = F.array_distinct(
        F.transform("error_codes", lambda code: translate(code, groups))
    )
    category, rule_id = (
        F.split_part("group", F.lit("/"), F.lit(part)) for part in (1, 2)
    )
    return (
        validation_results.groupBy("dataset", "delivery_id", "error_codes")
        .count()
        .withColumn("group", F.explode(row_groups))
        .groupBy("dataset", category.alias("category"), rule_id.alias("rule_id"))
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct("delivery_id").alias("delivery_count"),
        )
    )


def _with_spend_column(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "spend", F.when(is_purchase(), parse_wide_decimal(F.col("amount")))
    )
