"""Tests for the on-disk output of the lake jobs. All order data is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgate.operators import layout
from feedgate.plans.lake import audit, evolution, incremental, maintenance, orders
from feedgate.plans.lake.incremental import IncrementalLake
from feedgate.runs import Run
from feedgate.storage.formats import write_lossless
from feedgate.storage.releases import get_latest_release_path
from feedgate.storage.tables import Table
from tests.model import orders as model
from tests.model import profiles
from tests.support import (
    assert_rows,
    crash_before_commit,
    snapshot_files,
    get_executed_plan,
    largest_shares,
    rows_of,
    make_valid_delivery,
)

HEADER = "order_id,customer_id,email,order_date,amount\n"
FIRST, SECOND = date(2025, 4, 1), date(2025, 4, 2)


@pytest.fixture
def order_files(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        HEADER + "o1,c1, A@B.Example ,2025-04-01,1.005\n" * 2
    )
    (input_dir / "b.csv").write_text(
        HEADER + "o1,c9,,2025-04-02,9\no2,c2,,2025-04-02,n/a\n"
    )
    return str(input_dir)


def test_load_orders_is_idempotent(spark, order_files, out):
    for _ in range(2):
        orders.load_orders(spark, order_files, out, "lake_test")
    expected = [
        ("o1", "c1", "a@b.example", Decimal("1.01"), FIRST),
        ("o2", "c2", None, None, SECOND),
    ]
    assert_rows(spark.sql("SELECT * FROM lake_test"), expected)
    partitions = sorted(
        path.parent.name
        for path in Path(get_latest_release_path(spark, out)).rglob("*.parquet")
    )
    assert partitions == [f"order_date={FIRST}", f"order_date={SECOND}"]

    revenue = orders.compute_daily_revenue(spark, "lake_test", SECOND, SECOND)
    assert_rows(revenue, [(SECOND, 1, 1, None)])
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(revenue)


def test_strict_load_skips_failed_file_and_reports_invalid_value(
    spark, order_files, out
):
    report = orders.load_orders_strictly(spark, order_files, out)
    assert_rows(
        report.select(
            "status", "first_bad_line", "reason", "bad_value", "written_records"
        ),
        [("loaded", None, None, None, 1), ("failed", 3, "INVALID_AMOUNT", "n/a", 0)],
    )
    assert [path.name[-5:] for path in Path(out).rglob("file=*")] == ["a.csv"]


def test_strict_load_reports_every_file_and_preserves_extra_columns(
    spark, tmp_path, out
):
    contents = {
        "header": HEADER,
        "other": "amount,note,order_date,email,customer_id,order_id\n1,kept,,,,o1\n",
        "quote": HEADER + 'o1,"open\n',
        "short": "order_id\no1\n",
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, text in contents.items():
        (input_dir / name).write_text(text)
    report = orders.load_orders_strictly(spark, str(input_dir), out).orderBy(
        "source_file"
    )
    assert rows_of(report, "status", "reason", "written_records") == [
        ("loaded", None, 0),
        ("loaded", None, 1),
        ("failed", "BROKEN_QUOTING", 0),
        ("failed", "MISSING_COLUMN", 0),
    ]
    (written_row,) = spark.read.parquet(
        f"{get_latest_release_path(spark, out)}/files"
    ).collect()
    assert (written_row.order_id, written_row.extra_columns) == ("o1", {"note": "kept"})


def test_incremental_merge_skips_already_merged_files(
    spark, order_files, out, monkeypatch
):
    lake = IncrementalLake(spark, out)
    lake.merge_folder(order_files)
    Path(order_files, "c.csv").write_text(HEADER + "o2,c3,,2025-04-01,2\n")
    read_spy = Mock(wraps=incremental.read_objects)
    monkeypatch.setattr(incremental, "read_objects", read_spy)
    lake.merge_folder(order_files)

    assert rows_of(read_spy.call_args.args[0], "key") == [("c.csv",)]
    merged = lake.orders.read().select(
        "order_id", "order_date", "source_file", "file_count"
    )
    assert_rows(merged, [("o1", SECOND, "b.csv", 2), ("o2", FIRST, "c.csv", 2)])


def test_release_is_not_published_when_reconciliation_fails(
    spark, table, awkward, out, monkeypatch
):
    audit.publish_reconciled(table("order_feed"), out, "reconciled_orders", Run())
    monkeypatch.setattr(
        audit, "curate_orders", lambda df: orders.curate_orders(df).limit(9)
    )
    with pytest.raises(audit.ReconciliationError):
        audit.publish_reconciled(table("order_feed"), out, "reconciled_orders", Run())
    assert spark.table("reconciled_orders").count() == len(
        model.orders_lake_load(awkward)
    )
    assert get_latest_release_path(spark, out).endswith("release-000001")


def test_incremental_merge_handles_out_of_order_files_reruns_and_crashes(
    spark, table, awkward, out
):
    records = table("order_feed")
    lake = IncrementalLake(spark, out)
    lake.merge(records.where("source_file >= 'orders_20250420'"))
    with crash_before_commit("orders"):
        lake.merge(records)
    for _ in range(2):
        lake.merge(records)

    assert_rows(lake.orders.read(), model.lake_incremental_merge(awkward))
    assert_rows(
        lake.files.read().select("source_file"), set(rows_of(records, "source_file"))
    )
    assert_rows(lake.quarantine.read(), rows_of(records.where("order_id is null")))


def test_compaction_bounds_file_count_and_size_and_writes_sorted_compressed_files(
    spark, out
):
    month = F.when(F.col("id") < 1000, "hot").otherwise("quiet").alias("month")
    df = spark.range(1050).select(
        F.nullif(F.col("id") * 37 % 101, F.lit(5)).alias("key"), month
    )
    file_layout = maintenance.FileLayout(
        ["month"], ["key"], max_rows_per_file=100, compression="gzip"
    )
    assert_rows(maintenance.compact(df, out, file_layout), rows_of(df))

    assert 10 <= len(list(Path(out, "month=hot").glob("*.parquet"))) <= 20
    assert len(list(Path(out, "month=quiet").glob("*.parquet"))) == 1
    for file in map(pq.ParquetFile, Path(out).rglob("*.parquet")):
        keys = [-1 if key is None else key for key in file.read()["key"].to_pylist()]
        assert len(keys) <= 100 and keys == sorted(keys)
        assert file.metadata.row_group(0).column(0).compression == "GZIP"


def test_format_conversion_detects_lossy_write(table, out, monkeypatch):
    def write_lossy(df, path, file_format):
        write_lossless(
            df.withColumn("customer_id", F.trim("customer_id")), path, file_format
        )

    monkeypatch.setattr(maintenance, "write_lossless", write_lossy)
    df = orders.curate_orders(table("order_feed"))
    changed_count = df.where(F.col("customer_id") != F.trim("customer_id")).count()
    (report,) = maintenance.convert_formats(df, out, ["csv"]).collect()
    assert report.mismatched_rows == 2 * changed_count > 0


def test_schema_evolution_writes_per_version_columns_and_preserves_existing_files(
    spark, table, awkward, out
):
    deliveries = table("partner_deliveries")
    other_inputs = [
        table(name) for name in ("partner_customers", "partner_events", "field_rules")
    ]
    evolution.write_versions(deliveries.where("schema_version < 4"), *other_inputs, out)
    before = snapshot_files(out)
    evolution.write_versions(deliveries, *other_inputs, out)

    assert before.items() <= snapshot_files(out).items()
    expected_columns = {
        *evolution.COMMON_COLUMNS,
        *profiles.get_field_rules(awkward, "events", 2),
    }
    assert set(Table(spark, f"{out}/version_2").read().columns) == expected_columns
    merged = evolution.extract_string_members(
        evolution.read_versions(spark, out), "currency", "campaign", "note"
    )
    assert_rows(merged, profiles.lake_schema_evolution(awkward))


def test_large_schema_version_write_is_distributed_across_tasks(
    spark, table, monkeypatch, out
):
    monkeypatch.setattr(layout, "_SORT_BYTES_PER_TASK", 25_000, raising=False)
    with largest_shares(evolution) as max_task_shares:
        evolution.write_versions(
            *make_valid_delivery(spark, 2000), table("field_rules"), out
        )
    assert max_task_shares["events"] < 0.1
    stored = evolution.read_versions(spark, out).select("line_number", "event_id")
    assert_rows(stored, [(i, str(i)) for i in range(2000)])
