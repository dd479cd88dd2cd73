"""Declarative column-level data tests. Failures are counted but don't fail the job."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.unions import union_all


class ColumnTests(NamedTuple):
    """The data tests for one column of a relation. Supports `not_null` and `unique`."""

    relation: str
    column: str
    tests: Sequence[str] = ("not_null", "unique")


def run_tests(
    relations: Mapping[str, DataFrame], specs: Sequence[ColumnTests]
) -> DataFrame:
    """Return one row per test, where `failures` counts null rows or distinct duplicated values."""
    results = union_all(
        _run_column_tests(relations[spec.relation], spec) for spec in specs
    )
    return results.withColumn("passed", F.col("failures") == 0)


def _run_column_tests(df: DataFrame, spec: ColumnTests) -> DataFrame:
    is_null = F.col("value").isNull()
    row_count = F.col("count")
    failure_counts = {
        "not_null": F.coalesce(F.sum(F.when(is_null, row_count)), F.lit(0)),
        "unique": F.count_if(~is_null & (row_count > 1)),
    }
    if unknown := set(spec.tests) - set(failure_counts):
        raise ValueError(f"unknown data tests: {sorted(unknown)}")
    return (
        df.groupBy(F.col(spec.column).alias("value"))
        .count()
        .agg(*(failure_counts[name].alias(name) for name in spec.tests))
        .withColumns(
            {"relation": F.lit(spec.relation), "column_name": F.lit(spec.column)}
        )
        .unpivot(["relation", "column_name"], list(spec.tests), "test_name", "failures")
    )
