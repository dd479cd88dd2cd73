"""Parse event lines and validate them against the rules and their delivery's accepted customers."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import all_failures, all_rules_pass
from feedgate.functions.json import transform_string_members
from feedgate.functions.numbers import is_negative
from feedgate.functions.text import cleaned, folded, null_if_empty, trimmed
from feedgate.functions.times import parse_timestamp
from feedgate.operators.dedupe import get_first_per_key, flag_duplicates
from feedgate.operators.joins import lookup
from feedgate.operators.layout import computed_once, estimate_sort_partitions
from feedgate.operators.members import extract_members
from feedgate.plans.partner.customers import (
    CUSTOMER_KEY,
    select_accepted_customers,
    judge_customers,
)
from feedgate.runs import run_concurrently
from feedgate.storage.scratch import materialize

# The allowed values agreed with partners.
EVENT_TYPES = ("page_view", "purchase", "email_open", "email_click")
EVENT_SOURCES = ("web", "email", "store")

# The standard members in their agreed order, with the kind of value each holds.
EVENT_MEMBERS = {
    "event_id": "id",
    "customer_id": "id",
    "event_type": "code",
    "event_timestamp": "string",
    "amount": "number",
    "source": "code",
}
LOWER_CASE_MEMBERS = tuple(
    name for name, kind in EVENT_MEMBERS.items() if kind == "code"
)
EVENT_KEY = ["delivery_id", "event_id"]


def parse_events(lines: DataFrame, *extra_columns: str, **derived: Column) -> DataFrame:
    """Parse each line into normalised standard members, null where missing or unparseable.

    `amount` holds a purchase's amount as a numeric string. `extra_columns` may include the raw
    `line` and `record`, the full normalised event as a JSON string. `derived` adds columns
    computed from the output of `extract_members`.
    """
    extracted = extract_members(lines, "line", EVENT_MEMBERS).withColumns(derived)
    if "record" in extra_columns:
        record = F.when(F.col("is_plain"), F.col("line")).otherwise(event_json())
        extracted = extracted.withColumn("record", record)
    columns = (
        "delivery_id",
        "line_number",
        "is_json",
        "is_object",
        *EVENT_MEMBERS,
        *extra_columns,
    )
    # This barrier also keeps each generated method small enough for the JVM to compile.
    raw = computed_once(
        extracted.select(*columns, *derived, F.col("is_plain").alias("_is_plain"))
    )
    return (
        raw.withColumns(_normalised_texts())
        .withColumns(_typed_members())
        .drop("_is_plain")
    )


def validate_events(
    lines: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the `parse_events` output with `error_codes`, `accepted` and `is_known_customer`.

    `customers` holds the raw records. Within a delivery, every line after the first with a given
    event id is a duplicate, even if the first is rejected. Detecting duplicates takes a second
    pass, so the parsed columns are materialized to avoid parsing the JSON twice.
    """
    parsed, known_customers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(parse_events(lines, *extra_columns), "parsed_events"),
        lambda: materialize(select_accepted_customers(customers), "accepted_customers"),
    )
    return validate_parsed_events(parsed, known_customers)


def validate_parsed_events(parsed: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Like `validate_events`, but takes parsed, materialized events and the accepted customers."""
    return with_validation_result(
        flag_duplicates(parsed, EVENT_KEY, F.col("line_number")), known_customers
    )


def validate_datasets(
    records: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the customer and event validation results, validating each customer only once."""
    columns = (*CUSTOMER_KEY, "line_number", "error_codes", "accepted")
    customers, parsed = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            judge_customers(records).select(*columns), "customer_verdicts"
        ),
        lambda: materialize(parse_events(lines), "parsed_events"),
    )
    return customers, validate_parsed_events(parsed, customers.where("accepted"))


def with_validation_result(parsed: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Validate parsed events that already have `is_repeat`, given the accepted customer keys."""
    known_keys = known_customers.select(
        *CUSTOMER_KEY, F.lit(True).alias("is_known_customer")
    )
    joined = lookup(parsed, known_keys, CUSTOMER_KEY).fillna(False, "is_known_customer")
    return joined.withColumns(_validation_columns())


def select_prevalidated_events(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the events that pass validation, without checking that their customer exists.

    The result has the delivery id, line number, event and customer ids, and the requested `fields`
    of `parse_events`. Only the first line per event id can qualify, so this takes a single pass.
    """
    assumed_flags = {"is_repeat": F.lit(False), "is_known_customer": F.lit(True)}
    is_valid = _validation_columns()["accepted"].alias("is_sound")
    parsed = parse_events(
        lines, *(name for name in fields if name not in EVENT_MEMBERS)
    )
    columns = (*EVENT_KEY, "line_number", "customer_id", *fields)
    candidates = parsed.withColumns(assumed_flags).select(*columns, is_valid)
    deduplicated = get_first_per_key(
        computed_once(candidates), EVENT_KEY, ["line_number"]
    )
    return deduplicated.where("is_sound").drop("is_sound")


def select_accepted_events(
    lines: DataFrame, customers: DataFrame, *fields: str
) -> DataFrame:
    """Return the events that `validate_events` accepts, in a single pass.

    The result has the same columns as `select_prevalidated_events`.
    """
    prevalidated = select_prevalidated_events(lines, *fields)
    return lookup(
        prevalidated, select_accepted_customers(customers), CUSTOMER_KEY, "left_semi"
    )


def select_accepted_lines(
    lines: DataFrame, customers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the accepted events of `deliveries`, with the delivery columns and the raw `line`.

    Validation runs on a narrow projection. The raw text is then shuffled once, on a key that can't
    be skewed, with a partition count based on its size. That also bounds the next step's task size.
    """
    hashed = lines.withColumn("_digest", F.xxhash64("line"))
    accepted = select_accepted_events(hashed, customers, "_digest")
    matched = lookup(accepted, deliveries, ["delivery_id"], "inner")

    # The digest distinguishes different lines that share a delivery id and line number.
    join_keys = ["_digest", "_position"]
    num_partitions = estimate_sort_partitions(lines, "line")
    position = F.struct("delivery_id", "line_number").alias("_position")
    raw_lines = hashed.select("_digest", position, "line").repartition(
        num_partitions, *join_keys
    )
    return (
        matched.select("*", position)
        .repartition(num_partitions, *join_keys)
        .join(
            get_first_per_key(raw_lines, join_keys, ["line"]).hint("merge"), join_keys
        )
        .drop(*join_keys)
    )


def is_purchase() -> Column:
    """True for a parsed event of type purchase. Never null."""
    return F.col("event_type").eqNullSafe("purchase")


@cache
def event_json() -> Column:
    """Normalise all parsed `members` and serialise them as JSON; null for non-object lines."""
    return transform_string_members(
        "line", _normalised_string, _may_need_normalising(F.col("line"))
    )


def _may_need_normalising(line: Column) -> Column:
    """False only if the line has no escapes or padded values and all codes match `[a-z_]*`."""
    padding = r'\s|(?<=\s")\s*+[,}]'
    unnormalised_code = rf'(?:{"|".join(LOWER_CASE_MEMBERS)})"\s*+:\s*+"(?![a-z_]*+")'
    return line.contains("\\") | line.rlike(f'(?U)"(?:{padding}|{unnormalised_code})')


def _normalised_string(name: Column, text: Column) -> Column:
    return F.when(name.isin(*LOWER_CASE_MEMBERS), folded(text)).otherwise(trimmed(text))


@cache
def _normalised_texts() -> dict[str, Column]:
    """Normalise string members, skipping plain lines, which need no trimming or lowercasing."""
    normalisers = {"id": cleaned, "code": folded, "string": trimmed}
    fast_path = {"id": null_if_empty, "code": F.col, "string": F.col}
    return {
        name: F.when(F.col("_is_plain"), fast_path[kind](name)).otherwise(
            normalisers[kind](name)
        )
        for name, kind in EVENT_MEMBERS.items()
        if kind in normalisers
    }


@cache
def _typed_members() -> dict[str, Column]:
    return {
        "event_timestamp": parse_timestamp(F.col("event_timestamp")),
        "amount": F.when(is_purchase(), F.col("amount")),
    }


@cache
def _validation_columns() -> dict[str, Column]:
    rules = {
        "MISSING_EVENT_ID": F.col("event_id").isNotNull(),
        "DUPLICATE_EVENT_ID": ~F.col("is_repeat"),
        "MISSING_EVENT_CUSTOMER_ID": F.col("customer_id").isNotNull(),
        "ORPHAN_CUSTOMER_ID": F.col("customer_id").isNull()
        | F.col("is_known_customer"),
        "INVALID_EVENT_TYPE": F.col("event_type").isin(*EVENT_TYPES),
        "INVALID_EVENT_TIMESTAMP": F.col("event_timestamp").isNotNull(),
        "INVALID_EVENT_SOURCE": F.col("source").isin(*EVENT_SOURCES),
        "INVALID_PURCHASE_AMOUNT": ~is_purchase() | F.col("amount").isNotNull(),
        "NEGATIVE_PURCHASE_AMOUNT": ~is_negative(F.col("amount")),
    }
    error_codes = (
        F.when(~F.col("is_json"), F.array(F.lit("MALFORMED_JSON")))
        .when(~F.col("is_object"), F.array(F.lit("EVENT_NOT_AN_OBJECT")))
        .otherwise(all_failures(rules))
    )
    return {"error_codes": error_codes, "accepted": all_rules_pass(rules)}
