"""Tests for warehouse export loads, model builds and data tests. All orders are synthetic."""

import pytest

from feedgate import cli
from feedgate.plans.cdc.queries import cdc_customer_history
from feedgate.plans.warehouse import models
from feedgate.plans.warehouse.data_tests import ColumnTests, run_tests
from feedgate.plans.warehouse.loading import load_exports
from feedgate.plans.warehouse.queries import warehouse_order_load
from feedgate.storage.tables import Table
from tests.support import assert_rows, rows_of


def test_warehouse_appends_only_fully_valid_files_and_runs_data_tests(
    spark, tmp_path, out
):
    exports_dir = tmp_path / "in"
    exports_dir.mkdir()
    (exports_dir / "good.csv").write_bytes(
        b'header\r\no1,c1,2025-04-01,2450.00\r\n"o2",c1,,100\r\n,,,\r\n'
    )
    (exports_dir / "bad.csv").write_text(
        "header\no3,c1,2025-04-01,5\no4,c1,2025-04-31,5\n"
    )
    cli.main(["warehouse", "--exports", str(exports_dir), "--output", out])

    assert_rows(
        spark.table("analytics.customer_revenue"), [("c1", 2550, 2), (None, None, 1)]
    )
    results_df = Table(spark, f"{out}/analytics/test_results").read()
    assert dict(rows_of(results_df, "test_name", "passed")) == {
        "not_null": False,
        "unique": True,
    }
    rejected_files_df = load_exports(spark, str(exports_dir), out)
    assert rows_of(rejected_files_df, "first_bad_line", "reason") == [
        (3, "invalid_date")
    ]
    assert_rows(
        models.build_revenue_model(spark, out), [("c1", 5100, 4), (None, None, 2)]
    )


def test_unknown_data_tests_are_rejected(spark):
    with pytest.raises(ValueError, match="positive"):
        run_tests(
            {"numbers": spark.range(1)}, [ColumnTests("numbers", "id", ["positive"])]
        )


def test_star_schema_build_fails_on_missing_dimension_row(
    spark, awkward, out, monkeypatch
):
    build_date_dim = models.date_dimension
    monkeypatch.setattr(
        models, "date_dimension", lambda df: build_date_dim(df).where("month != 4")
    )
    orders_df = warehouse_order_load(spark, awkward.folder)
    with pytest.raises(ValueError, match="202504"):
        models.build_star_schema(
            orders_df, cdc_customer_history(spark, awkward.folder), out
        )
