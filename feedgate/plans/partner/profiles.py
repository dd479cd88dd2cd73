"""Profile partner data: missing values, distinct values, event shapes, ranges and duplicates.

Profiles cover all records, including rejected ones. Columns are unpivoted and grouped by distinct
value before they are counted, so one aggregation handles any number of columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.json import (
    canonical_json,
    parse_exact_members,
    is_missing,
    json_type,
    as_string,
    collect_json_types,
)
from feedgate.functions.numbers import canonical_number, is_number, percent
from feedgate.functions.text import cleaned, folded, is_blank, trimmed
from feedgate.functions.times import parse_timestamp
from feedgate.operators.joins import lookup
from feedgate.operators.layout import computed_once
from feedgate.operators.members import explode_plain_members
from feedgate.operators.parsing import filter_json_objects
from feedgate.operators.unions import union_all
from feedgate.plans.partner.customers import normalise_customers
from feedgate.plans.partner.events import (
    EVENT_MEMBERS,
    LOWER_CASE_MEMBERS,
    parse_events,
)
from feedgate.plans.partner.summaries import union_datasets
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.scratch import materialize

# 2^14 buckets: a standard error of 0.8 percent in at most 8 KB per sketch.
SKETCH_BITS = 14
# `parse_events` casts or nulls these members, so their raw text is kept in separate columns.
_RAW_TEXT_COLUMNS = {"event_timestamp": "timestamp_text", "amount": "amount_text"}


def explode_members(objects: DataFrame, *columns: str) -> DataFrame:
    """Explode each object into one row per member, with `member_name`, `value` and `opens_object`.

    `opens_object` marks the first row of each object, so objects can be counted in the same pass.
    An empty object yields a row with a null name so that it is counted too.
    """
    member = F.posexplode_outer("members").alias("position", "member_name", "value")
    is_first_member = F.coalesce("position", F.lit(0)) == 0
    return objects.select(*columns, member).withColumn("opens_object", is_first_member)


def explode_string_members(lines: DataFrame) -> DataFrame:
    """Return `member_name` and trimmed `value` for every non-blank string member of each event."""
    members = filter_json_objects(lines, "line").select(
        F.explode("members").alias("member_name", "value")
    )
    strings = members.withColumn("value", trimmed(as_string(F.col("value"))))
    return computed_once(strings, "value").where(F.col("value") != "")


def profile_customer_columns(records: DataFrame) -> DataFrame:
    """Count null and distinct values per delivery and customer column; numbers compare by value."""
    text = F.col("lifetime_value")
    canonical = F.when(is_number(text), canonical_number(text)).otherwise(text)
    is_null = F.col("value").isNull()
    return (
        normalise_customers(records)
        .withColumn("lifetime_value", canonical)
        .unpivot("delivery_id", CUSTOMER_FIELDS, "column_name", "value")
        .groupBy("delivery_id", "column_name", "value")
        .count()
        .groupBy("delivery_id", "column_name")
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        .select(
            "delivery_id",
            "column_name",
            "record_count",
            "null_count",
            percent(F.col("null_count"), F.col("record_count")).alias("null_percent"),
            "distinct_count",
        )
    )


def profile_event_members(lines: DataFrame) -> DataFrame:
    """Profile the types, null count and distinct count of every observed member, per delivery."""
    objects = filter_json_objects(lines, "line").withColumn(
        "exact", parse_exact_members("line")
    )
    return _profile_members(_canonicalise_members(objects))


def profile_input_columns() -> dict[str, Column]:
    """Return the derived columns that `profile_parsed_events` needs from `parse_events`."""
    return {
        **{name: F.col(name) for name in ("is_plain", "further_members", "members")},
        **{raw_column: F.col(name) for name, raw_column in _RAW_TEXT_COLUMNS.items()},
        "exact": parse_exact_members("line"),
    }


def profile_parsed_events(parsed: DataFrame) -> DataFrame:
    """Like `profile_event_members`, but uses parsed columns instead of re-reading the lines."""
    plain = parsed.where("is_plain")
    non_plain = parsed.where("is_object and not is_plain")
    value_dfs = (
        _extract_standard_values(plain),
        _extract_extra_values(plain),
        _canonicalise_members(non_plain),
    )
    columns = ("delivery_id", "member_name", "value_type", "content", "opens_object")
    return _profile_members(union_all(df.select(*columns) for df in value_dfs))


def estimate_member_distincts(lines: DataFrame) -> DataFrame:
    """Estimate distinct strings per member over the whole feed. Only HLL sketches are shuffled."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_BITS))
    return (
        explode_string_members(lines)
        .groupBy("member_name")
        .agg(F.count("*").alias("value_count"), estimate.alias("approx_distinct"))
    )


def count_event_shapes(lines: DataFrame) -> DataFrame:
    """Count objects and deliveries per shape (the list of `name:type` pairs sorted by name)."""
    # Parsed objects list their members in a fixed order, so shapes can be grouped before sorting.
    types = F.transform(F.map_values("members"), json_type)
    entries = F.array_sort(F.arrays_zip("names", "types"))
    shape = F.transform(
        entries, lambda entry: F.concat_ws(":", entry["names"], entry["types"])
    )
    return (
        filter_json_objects(lines, "line")
        .groupBy(
            F.map_keys("members").alias("names"), types.alias("types"), "delivery_id"
        )
        .count()
        .groupBy(shape.alias("shape"))
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("delivery_count"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
    )


def compute_date_ranges(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct business key count and timestamp range per delivery and dataset."""
    return (
        _build_keyed_records(customers, lines)
        .groupBy("delivery_id", "dataset")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("business_key").alias("distinct_keys"),
            F.count("instant").alias("timed_records"),
            F.min("instant").alias("min_timestamp"),
            F.max("instant").alias("max_timestamp"),
        )
    )


def find_duplicate_keys(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find duplicate business keys within a delivery and flag whether their records are identical.

    Records are compared by SHA-256, so only a 32-byte digest is shuffled instead of the full text.
    """
    digest = F.unhex(F.sha2("received_text", 256))
    return (
        _build_keyed_records(customers, lines)
        .groupBy("delivery_id", "dataset", "business_key", digest.alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
        )
        .groupBy("delivery_id", "dataset", "business_key")
        .agg(
            F.sum(F.when(F.col("business_key").isNotNull(), F.col("copies"))).alias(
                "record_count"
            ),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            (F.count("*") == 1).alias("identical"),
        )
        .where(F.col("record_count") > 1)
    )


def count_missing_by_segment(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count missing values per field, segmenting customers by country and events by type."""
    members = F.col("members")
    counts = union_datasets(
        _count_missing(
            customers,
            trimmed("country_code"),
            {name: is_blank(name) for name in CUSTOMER_FIELDS},
        ),
        _count_missing(
            filter_json_objects(lines, "line"),
            folded(as_string(members["event_type"])),
            {name: is_missing(members[name]) for name in EVENT_MEMBERS},
        ),
    )
    rate = percent(F.col("missing_count"), F.col("record_count")).alias(
        "missing_percent"
    )
    return counts.select(
        "dataset", "segment", "field_name", "record_count", "missing_count", rate
    )


def _extract_standard_values(plain: DataFrame) -> DataFrame:
    """Like `_canonicalise_members`, for the standard members, which plain lines always contain."""
    numeric = [name for name, kind in EVENT_MEMBERS.items() if kind == "number"]
    values = {name: F.col(_RAW_TEXT_COLUMNS.get(name, name)) for name in EVENT_MEMBERS}
    values |= {name: canonical_number(values[name]) for name in numeric}
    contents = (
        F.coalesce(value, F.lit("")).alias(name) for name, value in values.items()
    )
    names, member = list(values), F.col("member_name")
    value_type = F.when(~member.isin(numeric), "string").when(
        F.col("content") == "", "null"
    )
    return (
        plain.select("delivery_id", *contents)
        .unpivot("delivery_id", names, "member_name", "content")
        .withColumn("value_type", value_type.otherwise("number"))
        .withColumn("opens_object", member == names[0])
    )


def _extract_extra_values(plain: DataFrame) -> DataFrame:
    """Like `_canonicalise_members`, for the non-standard members of plain lines."""
    raw_value = F.col("written")
    is_string = raw_value.startswith('"')
    is_null = raw_value == "null"
    content = F.when(is_string, F.btrim(raw_value, F.lit('"'))).when(is_null, "")
    return explode_plain_members(plain, F.col("further_members")).withColumns(
        {
            "member_name": F.col("plain_name"),
            "value_type": F.when(is_string, "string")
            .when(is_null, "null")
            .otherwise("number"),
            "content": content.otherwise(canonical_number(raw_value)),
            "opens_object": F.lit(False),
        }
    )


def _canonicalise_members(objects: DataFrame) -> DataFrame:
    return (
        explode_members(objects, "delivery_id", "exact")
        .withColumn("value_type", json_type(F.col("value")))
        .withColumn("content", _canonical_value())
    )


def _profile_members(values: DataFrame) -> DataFrame:
    has_value = F.col("content") != ""
    members = (
        values.groupBy("delivery_id", "member_name", "value_type", "content")
        .agg(F.count("*").alias("copies"), F.count_if("opens_object").alias("objects"))
        .groupBy("delivery_id", "member_name")
        .agg(
            F.sum("objects").alias("objects"),
            F.sum(F.when(has_value, F.col("copies")).otherwise(0)).alias("value_count"),
            F.count_if(has_value).alias("distinct_count"),
            collect_json_types(F.col("value_type")).alias("json_types"),
        )
    )
    members = materialize(members, "members")
    parsed_counts = members.groupBy("delivery_id").agg(
        F.sum("objects").alias("parsed_count")
    )
    return lookup(
        members.dropna(subset="member_name"), parsed_counts, ["delivery_id"]
    ).select(
        "delivery_id",
        "member_name",
        "parsed_count",
        (F.col("parsed_count") - F.col("value_count")).alias("null_count"),
        "distinct_count",
        "json_types",
    )


def _canonical_value() -> Column:
    """Return a member's value as a canonical string for comparison, empty if it is missing."""
    value = F.col("value")
    value_type = F.col("value_type")
    name = F.col("member_name")
    text = value.try_cast("string")
    return (
        F.when((value_type == "string") & name.isin(*LOWER_CASE_MEMBERS), folded(text))
        .when(value_type == "string", trimmed(text))
        .when(value_type == "null", "")
        .otherwise(canonical_json(F.coalesce(F.col("exact")[name], value)))
    )


def _count_missing(
    df: DataFrame, segment: Column, conditions: Mapping[str, Column]
) -> DataFrame:
    return (
        df.groupBy(F.coalesce(segment, F.lit("")).alias("segment"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .unpivot(
            ["segment", "record_count"], list(conditions), "field_name", "missing_count"
        )
    )


def _build_keyed_records(customers: DataFrame, lines: DataFrame) -> DataFrame:
    customer_columns = {
        "business_key": cleaned("customer_id"),
        "instant": parse_timestamp(F.col("time_text")),
        "received_text": F.to_json(F.array(*CUSTOMER_FIELDS)),
    }
    event_columns = {
        "business_key": F.col("event_id"),
        "instant": F.col("event_timestamp"),
        "received_text": F.col("line"),
    }
    return union_datasets(
        customers.withColumn("time_text", trimmed("signup_timestamp")).withColumns(
            customer_columns
        ),
        parse_events(lines, "line").where("is_object").withColumns(event_columns),
        "delivery_id",
        "line_number",
        *event_columns,
    )
