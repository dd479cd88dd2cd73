"""Helpers for reading tables into Python and comparing results row by row."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgate.sources.landed import SCHEMAS
from feedgate.storage import paths


class Tables:
    """Expose each landed table in a folder as an attribute holding a lazily loaded list of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]
        setattr(self, name, rows)
        return rows

    def path(self, name):
        return f"{self.folder}/{name}.parquet"

    def arrow(self, name):
        return pq.read_table(self.path(name))

    def run_sql(self, sql):
        """Run a DuckDB query over the tables and return its rows, treating timestamps as UTC."""
        with duckdb.connect() as connection:
            for table_path in Path(self.folder).glob("*.parquet"):
                connection.register(table_path.stem, ds.dataset(table_path))
            rows = connection.sql(sql).fetchall()
        return [
            [
                value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                for value in row
            ]
            for row in rows
        ]


@dataclass(frozen=True, eq=False)
class Satisfies:
    """Matcher for any value that satisfies a predicate."""

    test: Any
    description: Any


NOT_NULL = Satisfies(lambda value: value is not None and value != "", "any value")


def approx_count(exact):
    """Match an estimate within 5 percent or 2 of the exact count, whichever is larger."""
    return Satisfies(
        lambda estimate: abs(estimate - exact) <= max(2, exact / 20), exact
    )


def rows_of(df, *columns):
    """Collect a DataFrame's rows as tuples, with arrays as tuples and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        _to_hashable(row)
        for row in zip(*(column.to_pylist() for column in table), strict=True)
    ]


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual, expected = rows_of(df), [_to_hashable(row) for row in expected]
    matcher_indices = {
        i
        for row in expected
        for i, value in enumerate(row)
        if isinstance(value, Satisfies)
    }

    def get_row_key(row):
        return tuple(value for i, value in enumerate(row) if i not in matcher_indices)

    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} missing {missing[:3]}, {len(extra)} extra {extra[:3]}"
        )
    actual_by_key = {get_row_key(row): row for row in actual}
    for row in expected:
        for i in matcher_indices:
            value, expectation = actual_by_key[get_row_key(row)][i], row[i]
            if not (
                expectation.test(value)
                if isinstance(expectation, Satisfies)
                else expectation == value
            ):
                raise AssertionError(
                    f"{df.columns[i]} is {value!r}, wanted {expectation}"
                )


def read_json_lines(folder):
    """Recursively read the JSON Lines records from all part files in a folder."""
    contents = (
        part.read_text(encoding="utf-8")
        for part in sorted(Path(folder).rglob("part-*"))
    )
    return [json.loads(line) for text in contents for line in text.split("\n") if line]


def snapshot_files(folder):
    """Return the content and modification time of every file under a folder."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in files}


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_valid_delivery(spark, size, **event_fields):
    """Build synthetic delivery, customer and event DataFrames with `size` valid event lines."""
    customer_values = [
        "c1",
        "a@example.test",
        "A",
        "B",
        "DK",
        "2025-01-01",
        "active",
        "true",
        "1",
    ]
    defaults = {
        "event_id": F.col("id").cast("string"),
        "customer_id": F.lit("c1"),
        "event_type": F.lit("page_view"),
        "event_timestamp": F.lit("2025-01-02T00:00:00Z"),
        "source": F.lit("web"),
    }
    event = F.struct(
        *(value.alias(name) for name, value in (defaults | event_fields).items())
    )
    return (
        spark.sql("select 1L as delivery_id, 7L as partner_id, 1 as schema_version"),
        spark.createDataFrame([(1, 2, *customer_values)], SCHEMAS["partner_customers"]),
        spark.range(size).select(
            F.lit(1).cast("bigint").alias("delivery_id"),
            F.col("id").alias("line_number"),
            F.to_json(event).alias("line"),
        ),
    )


@contextmanager
def largest_shares(module):
    """Spy on `module.materialize`, recording per label the largest row fraction one task wrote."""
    max_fractions = {}
    materialize = module.materialize

    def materialize_spy(df, label, *partition_by):
        written_df = materialize(df, label, *partition_by)
        counts = [
            count
            for _, count in written_df.groupBy(F.input_file_name()).count().collect()
        ]
        max_fractions[label] = max(counts) / sum(counts) if counts else 0
        return written_df

    with patch.object(module, "materialize", materialize_spy):
        yield max_fractions


@contextmanager
def crash_before_commit(table_folder):
    """Simulate a crash between a table's write and commit, and expect the enclosed job to fail."""
    create_text = paths.create_text

    def fail_on_commit(spark, location, text):
        if f"/{table_folder}/" in location:
            raise OSError("simulated crash")
        create_text(spark, location, text)

    with patch.object(paths, "create_text", fail_on_commit):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
