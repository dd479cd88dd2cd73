"""Fit baselines for event line counts and flag deliveries with anomalous volume.

The model is a median polish of `log(lines + 1)`: a level per partner plus a shift per weekday that
all partners share. Medians make it robust to outliers such as backfills and empty files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import utc_date
from feedgate.operators.joins import lookup
from feedgate.operators.unions import union_all
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import Table

# Sample size at which a weekday's shift is shrunk by half; smaller samples are shrunk more.
SHRINKAGE_STRENGTH = 2


@dataclass(frozen=True)
class Baselines:
    """Model parameters: `level` per partner, `shift` per weekday and a default for new partners."""

    partners: DataFrame
    weekdays: DataFrame

    def save(self, path: str) -> None:
        """Save both DataFrames in a single commit, overwriting any existing model."""
        Table(self.partners.sparkSession, path).replace(
            union_all([self.partners, self.weekdays])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Baselines":
        """Load the model stored at `path`."""
        df = Table(spark, path).read()
        return cls(
            df.dropna(subset="partner_id").select("partner_id", "level"),
            df.dropna(subset="weekday").select("weekday", "shift", "newcomer_level"),
        )


def compute_delivery_volumes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Count `actual_lines` for each received delivery and add the `weekday` it was due."""
    line_counts = lines.groupBy("delivery_id").agg(F.count("*").alias("actual_lines"))
    received = deliveries.dropna(subset="arrived_at").select(
        "delivery_id",
        "partner_id",
        "due_at",
        F.weekday(utc_date("due_at")).alias("weekday"),
    )
    volumes = received.join(line_counts, "delivery_id", "left").fillna(
        0, "actual_lines"
    )
    return materialize(volumes, "volumes")


def fit_baselines(history: DataFrame) -> Baselines:
    """Fit the model to historical volumes from `compute_delivery_volumes`."""
    log_lines = F.log1p("actual_lines")
    initial_levels = history.groupBy("partner_id").agg(
        _approx_median(log_lines).alias("level")
    )
    shrinkage_factor = F.count("*") / (F.count("*") + SHRINKAGE_STRENGTH)
    shifts = (
        lookup(history, initial_levels, ["partner_id"])
        .groupBy("weekday")
        .agg(
            (_approx_median(log_lines - F.col("level")) * shrinkage_factor).alias(
                "shift"
            )
        )
    )
    weekday_effects = (
        history.agg(_approx_median(log_lines).alias("newcomer_level"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(shifts, "weekday", "left")
        .fillna(0.0)
    )
    partner_levels = (
        _join_on_weekday(history, weekday_effects)
        .groupBy("partner_id")
        .agg(_approx_median(log_lines - F.col("shift")).alias("level"))
    )
    return Baselines(partner_levels, weekday_effects)


def check_volumes(
    volumes: DataFrame, baselines: Baselines, tolerance: float = 3.0
) -> DataFrame:
    """Predict `expected_lines` per delivery and flag deviations beyond a factor of `tolerance`."""
    log_expected = F.coalesce("level", "newcomer_level") + F.col("shift")
    log_error = F.abs(
        F.log((F.col("actual_lines") + 1) / (F.col("expected_lines") + 1))
    )
    return (
        lookup(
            _join_on_weekday(volumes, baselines.weekdays),
            baselines.partners,
            ["partner_id"],
        )
        .withColumn("expected_lines", F.greatest(F.expm1(log_expected), F.lit(0.0)))
        .select("delivery_id", "partner_id", "actual_lines", "expected_lines")
        .withColumn("warning", log_error > F.log(F.lit(tolerance)))
    )


def _join_on_weekday(volumes: DataFrame, weekday_effects: DataFrame) -> DataFrame:
    return volumes.join(F.broadcast(weekday_effects), "weekday", "left")


def _approx_median(value: Column) -> Column:
    """Approximate the median by averaging the two middle values from a bounded-size sketch."""
    percentiles = F.percentile_approx(value, [0.4999, 0.5001])
    return (percentiles[0] + percentiles[1]) / 2
