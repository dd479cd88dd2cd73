"""Warehouse queries over a directory of landed tables. Each starts from an empty warehouse."""

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans.cdc.changes import CUSTOMERS, select_changes
from feedgate.plans.cdc.downstream import build_history
from feedgate.plans.warehouse import models
from feedgate.plans.warehouse.data_tests import ColumnTests, run_tests
from feedgate.plans.warehouse.loading import load_exports
from feedgate.runs import run_concurrently, generate_unique_name
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import scratch_dir

DECLARED_TESTS = (*models.REVENUE_TESTS, ColumnTests("raw_orders", "order_id"))


def warehouse_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid export files and return the raw orders table."""
    return spark.table(_load_raw_orders(spark, data_dir))


def warehouse_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, test and return the customer revenue model."""
    return models.build_revenue_model(
        spark,
        scratch_dir(spark, "warehouse"),
        source_table=_load_raw_orders(spark, data_dir),
        analytics_schema=generate_unique_name("analytics"),
    )


def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the revenue model and raw orders, and return their failure counts."""
    orders = warehouse_order_load(spark, data_dir)
    relations = {
        "raw_orders": orders,
        models.REVENUE_MODEL: models.customer_revenue(orders),
    }
    return run_tests(relations, DECLARED_TESTS)


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order facts with their date keys and point-in-time customer versions."""
    changes = select_changes(load(spark, data_dir, "cdc_rows"), CUSTOMERS)
    orders, customer_history = run_concurrently(
        spark,
        lambda: warehouse_order_load(spark, data_dir),
        lambda: build_history(changes, CUSTOMERS, tracked=["email"]),
    )
    return models.build_star_schema(
        orders, customer_history, scratch_dir(spark, "star_schema")
    )


def _load_raw_orders(spark: SparkSession, data_dir: str) -> str:
    exports_path = landed_path(data_dir, "warehouse_lines")
    raw_schema = generate_unique_name("raw")
    load_exports(spark, exports_path, scratch_dir(spark, "warehouse"), raw_schema)
    return f"{raw_schema}.orders"
