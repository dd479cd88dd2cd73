"""Analytics models over the raw orders: customer revenue and a star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.numbers import sum_money
from feedgate.functions.times import utc_date
from feedgate.operators.history import point_in_time_join
from feedgate.plans.warehouse.data_tests import ColumnTests, run_tests
from feedgate.runs import Run, run_concurrently
from feedgate.storage.catalog import ensure_schema, register_external_table
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.scratch import save
from feedgate.storage.tables import Table

REVENUE_MODEL = "customer_revenue"
REVENUE_TESTS = (ColumnTests(REVENUE_MODEL, "customer_id"),)
UNKNOWN_VERSION = 0


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime revenue and order count per customer; null customer IDs form one group."""
    return orders.groupBy("customer_id").agg(
        sum_money("amount").alias("lifetime_revenue"), F.count("*").alias("order_count")
    )


def build_revenue_model(
    spark: SparkSession,
    warehouse_dir: str,
    source_table: str = "raw.orders",
    analytics_schema: str = "analytics",
) -> DataFrame:
    """Publish and return `ANALYTICS_SCHEMA.customer_revenue`; log its tests to `test_results`."""
    location = join_path(warehouse_dir, analytics_schema)
    ensure_schema(spark, analytics_schema, location)
    revenue = customer_revenue(spark.table(source_table))
    with new_release(spark, join_path(location, REVENUE_MODEL)) as release:
        revenue.write.parquet(release)
    model = register_external_table(
        spark, f"{analytics_schema}.{REVENUE_MODEL}", revenue.schema, release
    )
    results = run_tests({REVENUE_MODEL: model}, REVENUE_TESTS)
    Table(spark, join_path(location, "test_results")).append(Run().stamp(results))
    return model


def build_star_schema(
    orders: DataFrame, customer_history: DataFrame, output_dir: str
) -> DataFrame:
    """Publish `dim_customer`, `dim_date` and `fact_orders`, and return the fact table.

    The tables are published only if the referential integrity check passes. Each order references
    the customer version in effect at the end of its order date.
    """
    spark = orders.sparkSession
    with new_release(spark, output_dir) as release:
        dim_customer, dim_date = run_concurrently(
            spark,
            lambda: save(customer_history, join_path(release, "dim_customer")),
            lambda: save(date_dimension(orders), join_path(release, "dim_date")),
        )
        facts = save(
            build_order_facts(orders, dim_customer), join_path(release, "fact_orders")
        )
        if orphan_key := find_orphan_keys(facts, dim_customer, dim_date).first():
            raise ValueError(f"a fact row has no dimension row: {orphan_key.asDict()}")
    return facts


def build_order_facts(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Build one fact row per order, with its date key and customer version."""
    customer_versions = customer_history.select(
        "customer_id",
        utc_date("valid_from").alias("first_day"),
        utc_date("valid_to").alias("end_day"),
        "version",
        "email",
    )
    return point_in_time_join(
        orders, customer_versions, "customer_id", "order_date"
    ).select(
        "order_id",
        "customer_id",
        _date_key(),
        F.coalesce("version", F.lit(UNKNOWN_VERSION)).alias("customer_version"),
        F.col("email").alias("customer_email"),
        "amount",
    )


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with calendar attributes for each distinct order date."""
    order_date = F.col("order_date")
    distinct_dates = orders.select(order_date).dropna().distinct()
    return distinct_dates.select(
        _date_key(),
        order_date.alias("calendar_date"),
        F.year(order_date).alias("year"),
        F.quarter(order_date).alias("quarter"),
        F.month(order_date).alias("month"),
        F.dayofmonth(order_date).alias("day_of_month"),
        F.weekofyear(order_date).alias("iso_week"),
        (F.weekday(order_date) + 1).alias("iso_weekday"),
    )


def find_orphan_keys(
    facts: DataFrame, customers: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the date keys and known customer versions in `facts` that have no dimension row."""
    customer_keys = facts.where(F.col("customer_version") != UNKNOWN_VERSION).select(
        "customer_id", F.col("customer_version").alias("version")
    )
    joined_customers = customer_keys.distinct().join(
        customers, ["customer_id", "version"], "left"
    )
    joined_dates = (
        facts.select("date_key").dropna().distinct().join(days, "date_key", "left")
    )
    return (
        joined_customers.where(F.col("valid_from").isNull())
        .select("customer_id", "version")
        .unionByName(
            joined_dates.where(F.col("calendar_date").isNull()).select("date_key"),
            allowMissingColumns=True,
        )
    )


def _date_key() -> Column:
    date = F.col("order_date")
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).alias(
        "date_key"
    )
