"""Schema validation, drift detection, evolution checks, inference and sensitive data scanning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.checks import matching_condition_names
from feedgate.functions.field_rules import field_rule_struct, json_violation
from feedgate.functions.json import json_type, as_string, collect_json_types
from feedgate.functions.text import contains_email, is_blank, trimmed
from feedgate.functions.times import parse_timestamp
from feedgate.operators.joins import join_rules, lookup, materialize_for_join
from feedgate.operators.layout import computed_once
from feedgate.operators.parsing import filter_json_objects
from feedgate.operators.unions import union_all
from feedgate.plans.partner.events import select_accepted_lines
from feedgate.plans.partner.profiles import explode_members, explode_string_members
from feedgate.plans.partner.summaries import union_datasets
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.scratch import materialize

PROTECTED_CLASSIFICATIONS = ("personal", "sensitive")


def select_event_rules(rules: DataFrame) -> DataFrame:
    """Return the event field rules for all schema versions."""
    return rules.where(F.col("dataset") == "events")


def find_event_violations(
    deliveries: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per event and violated field rule, using the delivery's schema version."""
    field_rules = select_event_rules(rules).select(
        "schema_version", "field_name", field_rule_struct()
    )
    fields = _join_declared_members(deliveries, lines, field_rules)
    reason = json_violation(F.col("rule"), F.col("value_type"), F.col("text")).alias(
        "reason"
    )
    validation_results = fields.select(
        "delivery_id", "line_number", "field_name", reason
    )
    return computed_once(validation_results, "reason").where(
        F.col("reason").isNotNull()
    )


def assess_upgrade(
    deliveries: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Report the violations each partner must fix before upgrading to the next schema version.

    Counts, per field and reason, the events whose field is valid under the delivery's version but
    invalid under the next. Both versions are validated in a single pass over the events.
    """
    field_rules = select_event_rules(rules).select(
        "schema_version", "field_name", field_rule_struct()
    )
    field_key = ["schema_version", "field_name"]
    changed_rules = (
        field_rules.withColumnRenamed("schema_version", "next_version")
        .join(
            materialize_for_join(
                _find_next_versions(deliveries, select_event_rules(rules))
            ),
            "next_version",
        )
        .join(field_rules.withColumnRenamed("rule", "old"), field_key, "left")
        .where(~F.col("rule").eqNullSafe(F.col("old")))
    )
    value_columns = (F.col("value_type"), F.col("text"))
    passes_current_rule = json_violation(F.col("old"), *value_columns).isNull()
    reason = F.when(passes_current_rule, json_violation(F.col("rule"), *value_columns))
    return (
        _join_declared_members(deliveries, lines, changed_rules)
        .withColumn("reason", reason)
        .transform(computed_once, "reason")
        .dropna(subset="reason")
        .groupBy("partner_id", "schema_version", "next_version", "field_name", "reason")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("delivery_id").alias("delivery_count"),
        )
    )


def find_schema_drift(
    deliveries: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find undeclared and missing required JSON members under each delivery's schema version.

    Objects are pre-aggregated by their list of member names, so few rows are joined to the rules.
    """
    declared_fields = (
        select_event_rules(rules)
        .groupBy("schema_version")
        .agg(
            F.collect_set("field_name").alias("declared"),
            F.collect_set(F.when(F.col("required"), F.col("field_name"))).alias(
                "required"
            ),
        )
    )
    schema_variants = (
        filter_json_objects(lines, "line")
        .groupBy("delivery_id", F.map_keys("members").alias("names"))
        .agg(F.count("*").alias("objects"))
    )
    schema_variants = materialize(schema_variants, "member_names")
    parsed_counts = schema_variants.groupBy("delivery_id").agg(
        F.sum("objects").alias("parsed_count")
    )
    names_by_drift_type = F.create_map(
        F.lit("undeclared"),
        F.coalesce(F.array_except("names", "declared"), F.col("names")),
        F.lit("required_absent"),
        F.array_except("required", "names"),
    )
    is_absent = F.col("drift") == "required_absent"
    return (
        schema_variants.join(deliveries, "delivery_id")
        .transform(join_rules, declared_fields, "schema_version", "left")
        .select(
            "delivery_id",
            "objects",
            F.explode(names_by_drift_type).alias("drift", "drifting_names"),
        )
        .withColumn("member_name", F.explode("drifting_names"))
        .groupBy("delivery_id", "member_name", "drift")
        .agg(F.sum("objects").alias("record_count"))
        .transform(lookup, parsed_counts, ["delivery_id"])
        .withColumn(
            "breaking", is_absent & (F.col("record_count") == F.col("parsed_count"))
        )
    )


def classify_schema_changes(rules: DataFrame) -> DataFrame:
    """Classify changes between consecutive schema versions; only additions are non-breaking."""
    version_pairs = _pair_consecutive_versions(rules)
    version_key = ["dataset", "schema_version"]
    old_fields = rules.select(
        "dataset",
        F.col("schema_version").alias("older_version"),
        F.col("field_name").alias("link"),
        F.struct("field_name", "field_type", "required").alias("old"),
    ).join(version_pairs, ["dataset", "older_version"])
    old_names = old_fields.select(
        *version_key, F.col("link").alias("renamed_from"), "link"
    )
    new_fields = (
        rules.join(version_pairs, version_key, "left_semi")
        .join(old_names, [*version_key, "renamed_from"], "left")
        .select(
            *version_key,
            F.coalesce("link", "field_name").alias("link"),
            F.struct("field_name", "field_type", "required").alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_conditions = {
        "added": old.isNull(),
        "renamed": old["field_name"] != new["field_name"],
        "retyped": old["field_type"] != new["field_type"],
        "newly_required": new["required"] & ~old["required"].eqNullSafe(True),
        "removed": new.isNull(),
    }
    return (
        new_fields.join(old_fields, [*version_key, "link"], "full")
        .select(
            *version_key,
            F.coalesce(new["field_name"], old["field_name"]).alias("field_name"),
            F.explode(matching_condition_names(change_conditions)).alias("change_type"),
        )
        .withColumn("breaking", F.col("change_type") != "added")
    )


def scan_sensitive_data(
    records: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count values containing email addresses per field, and flag unprotected fields with any."""
    customer_values = records.unpivot([], CUSTOMER_FIELDS, "field_name", "value")
    values = union_datasets(
        customer_values.where(~is_blank("value")),
        explode_string_members(lines).withColumnRenamed("member_name", "field_name"),
    )
    field_key = ["dataset", "field_name"]
    counts = values.groupBy(*field_key).agg(
        F.count("*").alias("value_count"),
        F.count_if(contains_email(F.col("value"))).alias("email_count"),
    )
    latest_classifications = rules.groupBy(*field_key).agg(
        F.max_by("classification", "schema_version").alias("classification")
    )
    is_protected = F.col("classification").isin(*PROTECTED_CLASSIFICATIONS)
    return (
        counts.join(latest_classifications, field_key, "left")
        .fillna("undeclared", "classification")
        .select(*field_key, "classification", "value_count", "email_count")
        .withColumn("exposed", (F.col("email_count") > 0) & ~is_protected)
    )


def infer_event_fields(
    deliveries: DataFrame,
    records: DataFrame,
    lines: DataFrame,
    max_allowed_values: int = 10,
    min_samples: int = 50,
) -> DataFrame:
    """Infer a draft event schema for each partner from its accepted events.

    A string field is treated as an enum if it has at most `max_allowed_values` distinct values
    and is populated in at least `min_samples` events. Each value is hashed into a 64-bit bitmap,
    whose set-bit count is a lower bound on the field's cardinality. This prunes IDs and free text
    without grouping by value, so only the remaining fields' distinct values are counted exactly
    and then collected.
    """
    field_key = ["partner_id", "field_name"]
    value_type = F.col("value_type")
    text = F.col("text")
    events = select_accepted_lines(
        lines, records, deliveries.select("delivery_id", "partner_id")
    )
    value = F.col("value")
    values = (
        explode_members(filter_json_objects(events, "line"), "partner_id")
        .withColumns(
            {"value_type": json_type(value), "text": trimmed(as_string(value))}
        )
        .select(
            "partner_id",
            F.col("member_name").alias("field_name"),
            F.when((value_type != "null") & ~text.eqNullSafe(""), value_type).alias(
                "value_type"
            ),
            F.lower(text).alias("text"),
            "opens_object",
            parse_timestamp(text).isNotNull().alias("is_timestamp"),
        )
    )
    values = materialize(values, "member_values")

    types = F.col("types")
    is_string = value_type == "string"
    field_type = (
        F.when(F.size(types) == 0, "unknown")
        .when(F.size(types) > 1, "mixed")
        .when(F.get(types, 0) == "number", "decimal")
        .when(F.col("timestamps") == F.col("value_count"), "timestamp")
        .otherwise(F.get(types, 0))
    )
    hash_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(text), F.lit(64))
    )
    field_stats = values.groupBy(*field_key).agg(
        F.count_if("opens_object").alias("opened"),
        F.count(value_type).alias("value_count"),
        F.bit_count(F.bit_or(F.when(is_string, hash_bit))).alias("fewest_values"),
        F.count_if("is_timestamp").alias("timestamps"),
        collect_json_types(value_type).alias("types"),
    )
    field_stats = materialize(
        field_stats.withColumn("field_type", field_type), "fields"
    )
    enum_candidates = field_stats.where(
        (F.col("field_type") == "string")
        & (F.col("fewest_values") <= max_allowed_values)
        & (F.col("value_count") >= min_samples)
    )
    enum_candidates = materialize(enum_candidates.select(*field_key), "candidates")
    candidate_values = lookup(
        values.where(is_string), enum_candidates, field_key, "left_semi"
    ).select(*field_key, text)
    candidate_values = materialize(candidate_values.distinct(), "choices")
    enum_fields = (
        candidate_values.groupBy(*field_key)
        .count()
        .where(F.col("count") <= max_allowed_values)
    )
    allowed_values = (
        lookup(candidate_values, enum_fields, field_key, "left_semi")
        .groupBy(*field_key)
        .agg(F.sort_array(F.collect_list("text")).alias("allowed_values"))
    )
    event_counts = field_stats.groupBy("partner_id").agg(
        F.sum("opened").alias("objects")
    )
    inferred_fields = field_stats.dropna(subset="field_name").join(
        allowed_values, field_key, "left"
    )
    is_required = (F.col("value_count") == F.col("objects")).alias("required")
    return lookup(inferred_fields, event_counts, ["partner_id"]).select(
        *field_key, "field_type", is_required, "value_count", "allowed_values"
    )


def _pair_consecutive_versions(rules: DataFrame) -> DataFrame:
    """Pair each schema version after a dataset's first with its predecessor, `older_version`."""
    version_window = Window.partitionBy("dataset").orderBy("schema_version")
    versions = rules.select("dataset", "schema_version").distinct()
    return versions.withColumn(
        "older_version", F.lag("schema_version").over(version_window)
    ).dropna()


def _find_next_versions(deliveries: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each delivery schema version, declared or not, to the next higher version in `rules`."""
    version = F.col("schema_version")
    all_versions = union_all(
        [deliveries.select(version), rules.select(version.alias("declared"))]
    )
    next_version = F.array_min(
        F.filter("declared", lambda declared: declared > version)
    )
    return (
        all_versions.agg(
            *(F.collect_set(name).alias(name) for name in all_versions.columns)
        )
        .withColumn("schema_version", F.explode(version))
        .select(version, next_version.alias("next_version"))
    )


def _join_declared_members(
    deliveries: DataFrame, lines: DataFrame, field_rules: DataFrame
) -> DataFrame:
    """Join event objects to `field_rules` on schema version and extract each field's value."""
    value = F.col("members")[F.col("field_name")]
    return (
        filter_json_objects(lookup(lines, deliveries, ["delivery_id"], "inner"), "line")
        .transform(join_rules, field_rules, "schema_version")
        .withColumns(
            {"value_type": json_type(value), "text": trimmed(as_string(value))}
        )
    )
