"""Quarantine, mask and reprocess rejected records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import cleaned, is_blank
from feedgate.functions.times import add_duration
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.parsing import parse_json
from feedgate.plans.partner.customers import (
    CUSTOMER_KEY,
    select_accepted_customers,
    customer_json,
    normalise_customers,
    select_rejected_customers,
    with_validation_result,
)
from feedgate.plans.partner.events import (
    event_json,
    validate_events,
    select_prevalidated_events,
)
from feedgate.plans.partner.mapping import (
    CONTROLLED_FIELDS,
    POSITION,
    with_mapped_values,
)
from feedgate.plans.partner.summaries import union_datasets
from feedgate.runs import Run, run_concurrently
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import Table

MASK = "***"
VISIBLE_CLASSIFICATIONS = ("identifier", "internal")


def write_rejections(
    records: DataFrame, lines: DataFrame, root: str, run: Run
) -> DataFrame:
    """Write the rejections to `rejected_records` and return that table.

    Existing rows are replaced for every input delivery, even if it now has no rejections.
    """
    validation_results = (
        select_rejected_customers(records),
        validate_events(lines, records),
    )
    return write_rejections_from_results(records, lines, *validation_results, root, run)


def write_rejections_from_results(
    records: DataFrame,
    lines: DataFrame,
    customer_results: DataFrame,
    event_results: DataFrame,
    root: str,
    run: Run,
) -> DataFrame:
    """Write rejections like `write_rejections`, using precomputed validation results."""
    customers = customer_results.where(F.size("error_codes") > 0).select(
        *POSITION, "error_codes", customer_json().alias("record")
    )
    event_errors = event_results.where("not accepted").select(*POSITION, "error_codes")
    rejected_lines = lines.join(materialize(event_errors, "rejected_events"), POSITION)
    events = parse_json(rejected_lines, "line").select(
        *POSITION,
        "error_codes",
        event_json().alias("record"),
        F.col("line").alias("raw_line"),
    )
    rejections = union_datasets(customers, events).select(
        "dataset", *events.columns, F.lit(run.id).alias("ingestion_run_id")
    )
    table = Table(records.sparkSession, join_path(root, "rejected_records"))
    table.replace_where(
        union_datasets(records, lines, "delivery_id").distinct(), rejections
    )
    return table.read()


def mask_customers(rejected: DataFrame, rules: DataFrame) -> DataFrame:
    """Mask non-blank customer values, except in fields that `rules` classify as non-sensitive."""
    non_sensitive_rules = rules.where(
        F.col("field_name").isin(*CUSTOMER_FIELDS)
        & F.col("classification").isin(*VISIBLE_CLASSIFICATIONS)
    )
    visible_fields = non_sensitive_rules.agg(F.collect_set("field_name")).first()[0]
    return rejected.withColumns(
        {
            name: (
                cleaned(name)
                if name in visible_fields
                else F.when(~is_blank(name), MASK)
            )
            for name in CUSTOMER_FIELDS
        }
    )


def quarantine_customers(
    records: DataFrame, rules: DataFrame, restricted_path: str, masked_path: str
) -> DataFrame:
    """Write raw rejected customers and a masked copy for operators, and return the masked table.

    The tables use separate locations so that they can have separate access controls.
    """
    spark = records.sparkSession
    delivery_ids = records.select("delivery_id").distinct()
    originals = select_rejected_customers(records).select(
        *POSITION, "error_codes", "received.*"
    )
    originals = materialize(originals, "rejected_customers")
    masked_table = Table(spark, masked_path)
    run_concurrently(
        spark,
        lambda: Table(spark, restricted_path).replace_where(delivery_ids, originals),
        lambda: masked_table.replace_where(
            delivery_ids, mask_customers(originals, rules)
        ),
    )
    return masked_table.read()


def reprocess_customers(
    records: DataFrame, rules: DataFrame, root: str, replay_id: str
) -> DataFrame:
    """Revalidate rejected customers after applying value mappings to their controlled fields.

    Records keep their position in the delivery, so duplicates remain duplicates. The original
    rejections are stored in `rejected_customers`, and each recovered record is appended to
    `recovered_customers` only once.
    """
    spark = records.sparkSession
    rejected = select_rejected_customers(records).select(
        *POSITION,
        "received.*",
        "is_repeat",
        F.col("error_codes").alias("original_codes"),
    )
    corrections = {
        name: F.coalesce(f"mapped_{name}", name) for name in CONTROLLED_FIELDS
    }
    corrected = with_mapped_values(
        rejected.withColumn("original", F.struct("*")), rules
    )
    revalidated = with_validation_result(
        normalise_customers(corrected.withColumns(corrections))
    )
    revalidated = materialize(revalidated, "reprocessed_customers")

    recovered = revalidated.where("accepted").select(
        *POSITION, *CUSTOMER_FIELDS, F.lit(replay_id).alias("replay_id")
    )
    originals = revalidated.select("original.*")
    run_concurrently(
        spark,
        lambda: Table(spark, join_path(root, "rejected_customers")).append_unseen(
            originals, POSITION
        ),
        lambda: Table(spark, join_path(root, "recovered_customers")).append_unseen(
            recovered, POSITION
        ),
    )
    return revalidated.select(
        *POSITION,
        "original_codes",
        F.col("error_codes").alias("remaining_codes"),
        F.col("accepted").alias("recovered"),
    )


def recheck_orphans(
    deliveries: DataFrame,
    records: DataFrame,
    lines: DataFrame,
    grace_period: timedelta,
    root: str,
) -> DataFrame:
    """Release otherwise valid events whose customer is in another delivery from the same partner.

    That delivery may arrive up to `grace_period` after the event's own. Customers are deduplicated
    to their earliest delivery, so each event joins to at most one candidate.
    Released events go to `released_events`; the others stay in `unmatched_events`.
    """
    spark = records.sparkSession
    arrivals = deliveries.dropna(subset="arrived_at").select(
        "delivery_id", "partner_id", "arrived_at"
    )
    customers = select_accepted_customers(records)
    join_keys = ["partner_id", "customer_id"]
    earliest_deliveries = get_first_per_key(
        customers.join(arrivals, "delivery_id"),
        join_keys,
        ["arrived_at", "delivery_id"],
    ).select(*join_keys, F.struct("delivery_id", "arrived_at").alias("earliest"))

    prevalidated = select_prevalidated_events(
        lines, "event_type", "event_timestamp", "amount", "source"
    )
    orphans = lookup(
        lookup(prevalidated, customers, CUSTOMER_KEY, "left_anti"),
        arrivals,
        ["delivery_id"],
    )
    within_grace_period = F.col("earliest.arrived_at") <= add_duration(
        "arrived_at", grace_period
    )
    outcome_columns = {
        "status": F.when(within_grace_period, "released").otherwise("unmatched"),
        "matched_delivery_id": F.when(
            within_grace_period, F.col("earliest.delivery_id")
        ),
        "released_at": F.when(
            within_grace_period, F.greatest("earliest.arrived_at", "arrived_at")
        ),
    }
    rechecked = lookup(orphans, earliest_deliveries, join_keys).withColumns(
        outcome_columns
    )
    rechecked = materialize(
        rechecked.select(*prevalidated.columns, *outcome_columns), "orphans"
    )

    released = rechecked.where(F.col("status") == "released")
    unmatched = rechecked.where(F.col("status") == "unmatched").select(
        *prevalidated.columns
    )
    delivery_ids = lines.select("delivery_id").distinct()
    run_concurrently(
        spark,
        lambda: Table(spark, join_path(root, "released_events")).append_unseen(
            released, POSITION
        ),
        lambda: Table(spark, join_path(root, "unmatched_events")).replace_where(
            delivery_ids, unmatched
        ),
    )
    return rechecked.select(*POSITION, "event_id", "customer_id", *outcome_columns)
