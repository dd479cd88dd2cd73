"""SCD Type 2 history: convert a change log into numbered versions with validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup
from feedgate.operators.ordered import RangeSlices


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return one row per period in which a key existed with unchanged tracked values.

    `changes` must have an `is_deleted` flag, and the first `order_by` column is the change time.
    `valid_from` is inclusive; `valid_to` is exclusive and null for the current version. Changes are
    deduplicated first because identical rows cannot be split across range slices.
    """
    is_active = ~F.col("is_deleted")
    change_time = F.col(order_by[0])
    state = F.struct(
        is_active.alias("alive"),
        F.when(is_active, F.struct(*tracked_columns)).alias("tracked"),
    )
    slices = RangeSlices(
        changes.select(*keys, *order_by, state.alias("state")).distinct(),
        keys,
        order_by,
    )
    has_changed = ~F.col("state").eqNullSafe(F.col("before"))
    transitions = slices.with_previous("state", "before").where(has_changed)

    version_count = F.count_if("state.alive")
    periods = slices.carry(
        transitions,
        slices.summarise_ends(
            transitions,
            version_count.alias("opened"),
            F.min(change_time).alias("first_turn"),
        ),
        opened_earlier=F.sum("opened").over(slices.earlier),
        next_turn=F.lead("first_turn").over(slices.across),
    ).withColumns(
        {
            "version": F.coalesce("opened_earlier", F.lit(0))
            + version_count.over(slices.within),
            "valid_from": change_time,
            "valid_to": F.coalesce(
                F.lead(change_time).over(slices.within), F.col("next_turn")
            ),
        }
    )
    return periods.where("state.alive").select(
        *keys,
        "version",
        "state.tracked.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def point_in_time_join(
    df: DataFrame, periods: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left join each row to its key's period where `first_day <= date_column < end_day`.

    A key's periods must not overlap, and a null `end_day` is open-ended. Joining a hot key's rows to
    all of its periods would be quadratic. Instead, the distinct lookup dates and the period starts
    are unioned into one timeline per key, with at most two entries per calendar day.
    """
    value_columns = [
        name for name in periods.columns if name not in (key, "first_day", "end_day")
    ]
    period_starts = periods.where(
        ~F.col("first_day").eqNullSafe(F.col("end_day"))
    ).select(
        key,
        F.col("first_day").alias(date_column),
        F.struct("end_day", *value_columns).alias("_starts"),
    )
    lookup_dates = df.select(key, date_column).dropna().distinct()
    timeline_window = Window.partitionBy(key).orderBy(date_column)
    effective_periods = (
        period_starts.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn(
            "_period", F.last("_starts", ignorenulls=True).over(timeline_window)
        )
        .where(F.col("_starts").isNull() & F.col("_period").isNotNull())
        .where(F.coalesce(F.col(date_column) < F.col("_period.end_day"), F.lit(True)))
        .select(key, date_column, *(f"_period.{name}" for name in value_columns))
    )
    return lookup(df, effective_periods, [key, date_column])
