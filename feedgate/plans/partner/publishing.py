"""Publish accepted records as typed tables with lineage, and roll back bad deliveries.

A publication root holds, per dataset, `staged_*` (typed records of every run, accepted or not),
`held_*` (accepted records whose monetary value overflows the published decimal type) and
`validated_*` (the current row per key).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.numbers import parse_decimal
from feedgate.functions.times import parse_timestamp
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.ordered import RangeSlices
from feedgate.operators.unions import union_all
from feedgate.plans.partner.customers import select_accepted_customers, judge_customers
from feedgate.plans.partner.events import select_accepted_events, validate_events
from feedgate.plans.partner.reconciliation import PublicationGate, reconcile
from feedgate.runs import Run, run_concurrently
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import UpsertTable, Table

PUBLISHED_MONEY = "decimal(12,2)"


@dataclass(frozen=True)
class PublishTarget:
    """Mapping from a dataset's normalised records to its published table."""

    dataset: str
    key: str
    money_field: str
    file_column: str
    values: dict[str, Column]

    def typed(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        """Select each record's source position, key and typed values, `money_text` and `fits`."""
        amount = F.col(self.money_field)
        typed = records.select(
            "delivery_id",
            F.col("line_number").alias("source_line_number"),
            self.key,
            *(value.alias(name) for name, value in self.values.items()),
            amount.alias("money_text"),
            *extra_columns,
        )
        return typed.withColumn(
            "fits", F.col("money_text").isNull() | amount.isNotNull()
        )

    def staged(self, spark: SparkSession, root: str) -> Table:
        """Return the staging table of all ingested records, from which rollbacks restore rows."""
        return Table(spark, join_path(root, f"staged_{self.dataset}"))

    def held(self, spark: SparkSession, root: str) -> UpsertTable:
        """Return the quarantine table for accepted records whose monetary value overflows."""
        keys = ["delivery_id", "source_line_number"]
        return UpsertTable(
            spark, join_path(root, f"held_{self.dataset}"), keys, _latest_first_order()
        )

    def published(self, spark: SparkSession, root: str) -> UpsertTable:
        """Return the published table, which keeps the row from the latest delivery per key."""
        path = join_path(root, f"validated_{self.dataset}")
        return UpsertTable(spark, path, [self.key], _latest_first_order())


def customer_target() -> PublishTarget:
    """Return the publish target for `validated_customers`."""
    values = {
        "email_address": F.col("email"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "country_code": F.upper("country_code"),
        "signup_timestamp_utc": parse_timestamp(F.col("signup_timestamp")),
        "customer_status": F.col("status"),
        "marketing_consent": F.col("marketing_consent") == "true",
        "lifetime_value": parse_decimal(F.col("lifetime_value"), PUBLISHED_MONEY),
    }
    return PublishTarget(
        "customers", "customer_id", "lifetime_value", "customers_file", values
    )


def event_target() -> PublishTarget:
    """Return the publish target for `validated_events`."""
    values = {
        "customer_id": F.col("customer_id"),
        "event_type": F.col("event_type"),
        "event_timestamp_utc": F.col("event_timestamp"),
        "amount": parse_decimal(F.col("amount"), PUBLISHED_MONEY),
        "event_source": F.col("source"),
    }
    return PublishTarget("events", "event_id", "amount", "events_file", values)


def publish_customers(
    deliveries: DataFrame, records: DataFrame, root: str, run: Run
) -> DataFrame:
    """Upsert the accepted customers into `validated_customers` and return that table."""
    return publish(
        customer_target(), deliveries, records, judge_customers(records), root, run
    )


def publish_events(
    deliveries: DataFrame, records: DataFrame, lines: DataFrame, root: str, run: Run
) -> DataFrame:
    """Upsert the accepted events into `validated_events` and return that table."""
    return publish(
        event_target(), deliveries, lines, validate_events(lines, records), root, run
    )


def roll_back_customers(
    withdrawn: DataFrame, root: str, reason: str, run: Run
) -> DataFrame:
    """Roll back `validated_customers` to its state without the `delivery_id`s in `withdrawn`.

    Returns one row per changed customer for downstream consumers; the same rows are logged to
    `customer_rollbacks` with the reason. The published table is updated last, so an interrupted
    run can be retried.
    """
    spark = withdrawn.sparkSession
    target = customer_target()
    gate = PublicationGate(spark, root)
    table = target.published(spark, root)
    gate.withdraw(withdrawn, reason, run)

    published = table.read()
    affected = lookup(
        published, withdrawn.select("delivery_id"), ["delivery_id"], "left_semi"
    )
    affected = affected.select(
        "customer_id", F.col("delivery_id").alias("withdrawn_delivery_id")
    )
    remaining = _select_publishable(gate.admit(target.staged(spark, root).read()))
    candidates = lookup(
        remaining, affected.select("customer_id"), ["customer_id"], "left_semi"
    )
    restored = get_first_per_key(candidates, ["customer_id"], _latest_first_order())
    changes = materialize(affected.join(restored, "customer_id", "left"), "rollback")

    is_restored = F.col("delivery_id").isNotNull()
    corrections = changes.select(
        "customer_id",
        "withdrawn_delivery_id",
        F.when(is_restored, "restored").otherwise("removed").alias("action"),
        F.col("delivery_id").alias("restored_delivery_id"),
        "email_address",
        "lifetime_value",
    )
    Table(spark, join_path(root, "customer_rollbacks")).append_unseen(
        run.stamp(corrections).withColumn("reason", F.lit(reason)),
        ["customer_id", "withdrawn_delivery_id"],
    )
    table.replace_where(
        changes.select("customer_id"),
        changes.where(is_restored).select(*published.columns),
    )
    return corrections


def count_outcomes(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Count upsert outcomes of accepted records per delivery, as if published in delivery order.

    Instead of applying deliveries one by one, each record is compared with the previous version
    for the same key.
    """
    customers = select_accepted_customers(records, "line_number", *CUSTOMER_FIELDS[1:])
    events = select_accepted_events(
        lines, records, "event_type", "event_timestamp", "amount", "source"
    )
    counts = run_concurrently(
        records.sparkSession,
        lambda: _count_outcomes(customer_target(), customers),
        lambda: _count_outcomes(event_target(), events),
    )
    return union_all(counts)


def publish(
    target: PublishTarget,
    deliveries: DataFrame,
    raw: DataFrame,
    validated: DataFrame,
    root: str,
    run: Run,
) -> DataFrame:
    """Upsert the accepted rows of the deliveries whose `raw` and `validated` rows reconcile.

    Every step is safe to repeat, so an interrupted run can be retried.
    """
    spark = raw.sparkSession
    files = deliveries.select(
        "delivery_id", F.col(target.file_column).alias("source_file")
    )
    lineage = {
        "ingestion_timestamp_utc": F.lit(run.started_at),
        "ingestion_run_id": F.lit(run.id),
    }
    typed = lookup(target.typed(validated, "accepted"), files, ["delivery_id"])
    staged = target.staged(spark, root).append(typed.withColumns(lineage))

    gate = PublicationGate(spark, root)
    table = target.published(spark, root)
    inputs, outputs = (
        df.withColumn("dataset", F.lit(target.dataset)) for df in (raw, staged)
    )
    run_concurrently(
        spark,
        lambda: gate.record(reconcile(inputs, outputs, (target.dataset,)), run),
        lambda: target.held(spark, root).upsert(staged.where("accepted and not fits")),
    )
    table.upsert(_select_publishable(gate.admit(staged)))
    return table.read()


def _select_publishable(staged: DataFrame) -> DataFrame:
    return staged.where("accepted and fits").drop("accepted", "fits", "money_text")


def _latest_first_order() -> list[Column]:
    return [F.desc("delivery_id"), F.desc("ingestion_timestamp_utc")]


def _count_outcomes(target: PublishTarget, accepted: DataFrame) -> DataFrame:
    versions = target.typed(accepted).select(
        "delivery_id", target.key, "fits", F.struct(*target.values).alias("content")
    )
    in_range = F.col("fits")
    is_new = F.col("before").isNull()
    is_unchanged = F.col("before").eqNullSafe(F.col("content"))
    return (
        RangeSlices(versions, [target.key, "fits"], ["delivery_id"])
        .with_previous("content", "before")
        .groupBy("delivery_id", F.lit(target.dataset).alias("dataset"))
        .agg(
            F.count("*").alias("accepted_count"),
            F.count_if(in_range & is_new).alias("inserted_count"),
            F.count_if(in_range & ~is_new & ~is_unchanged).alias("updated_count"),
            F.count_if(in_range & is_unchanged).alias("unchanged_count"),
            F.count_if(~in_range).alias("held_count"),
        )
    )
