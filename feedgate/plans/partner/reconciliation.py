"""Reconcile record counts and block unreconciled or withdrawn deliveries from publication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup, materialize_for_join
from feedgate.operators.unions import union_all
from feedgate.runs import Run
from feedgate.storage.paths import join_path
from feedgate.storage.tables import UpsertTable, Table

DATASETS = ("customers", "events")


def reconcile(
    inputs: DataFrame, outputs: DataFrame, datasets: tuple[str, ...] = DATASETS
) -> DataFrame:
    """Compare input and output counts, returning one row per delivery for each of `datasets`.

    Both DataFrames have one row per record with `delivery_id` and `dataset`, and `outputs` also
    has `accepted`. The input is counted independently to detect dropped or duplicated rows.
    """
    return reconcile_counts(inputs.withColumn("count", F.lit(1)), outputs, datasets)


def reconcile_counts(
    inputs: DataFrame, outputs: DataFrame, datasets: tuple[str, ...] = DATASETS
) -> DataFrame:
    """Compare counts like `reconcile`, with each input row representing `count` records."""
    records = union_all(
        [
            inputs.select("delivery_id", "dataset", "count"),
            outputs.select("delivery_id", "dataset", F.col("accepted").cast("int")),
        ]
    )
    metrics = {
        "input": F.col("count"),
        "accepted": F.col("accepted"),
        "rejected": 1 - F.col("accepted"),
    }

    def sum_for_dataset(dataset: str, expr: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("dataset") == dataset, expr)), F.lit(0))

    counts = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            *(
                sum_for_dataset(dataset, expr).alias(f"{name}_count")
                for name, expr in metrics.items()
            ),
        )
        for dataset in datasets
    ]
    return (
        records.groupBy("delivery_id")
        .agg(F.array(*counts).alias("counts"))
        .select("delivery_id", F.inline("counts"))
        .withColumn(
            "processed_count", F.col("accepted_count") + F.col("rejected_count")
        )
        .withColumn("reconciles", F.col("processed_count") == F.col("input_count"))
    )


class PublicationGate:
    """Blocks publication of deliveries that failed reconciliation or were withdrawn."""

    def __init__(self, spark: SparkSession, root: str):
        self.reconciliations = UpsertTable(
            spark,
            join_path(root, "reconciliation"),
            keys=["delivery_id", "dataset"],
            precedence=[F.desc("recorded_at")],
        )
        self.withdrawals = Table(spark, join_path(root, "withdrawn_deliveries"))

    def record(self, reconciliation: DataFrame, run: Run) -> None:
        """Upsert the output of `reconcile`, keeping the latest result per delivery and dataset."""
        self.reconciliations.upsert(run.stamp(reconciliation))

    def withdraw(self, deliveries: DataFrame, reason: str, run: Run) -> None:
        """Permanently block the deliveries from publication."""
        entries = deliveries.select(
            "delivery_id", F.lit(reason).alias("reason")
        ).distinct()
        self.withdrawals.append_unseen(run.stamp(entries), ["delivery_id"])

    def admit(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to blocked deliveries."""
        blocked = (
            self.reconciliations.read()
            .where(~F.col("reconciles"))
            .select("delivery_id")
        )
        if self.withdrawals.exists():
            blocked = blocked.union(self.withdrawals.read().select("delivery_id"))
        if blocked.isEmpty():
            return df
        return lookup(df, materialize_for_join(blocked), ["delivery_id"], "left_anti")
