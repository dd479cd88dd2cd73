"""Run the lake jobs on a directory of landed tables with the standard parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans.lake import audit, evolution, maintenance, orders
from feedgate.plans.lake.incremental import IncrementalLake
from feedgate.runs import Run, generate_unique_name
from feedgate.sources.landed import landed_path, load
from feedgate.storage.scratch import materialize, scratch_dir

REVENUE_DAYS = (date(2025, 4, 1), date(2025, 4, 30))
# Order files are named by delivery date. One run merges up to mid-April, the next merges the rest.
MERGE_CUT_OFFS = ("orders_20250415", None)
MONTHLY_LAYOUT = maintenance.FileLayout(
    ["order_month"], sort_by=["customer_id", "order_id"]
)


def orders_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lake table, with one typed row per order."""
    return _publish_orders(spark, data_dir, generate_unique_name("lake_orders"))


def orders_lake_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load and report whether each order file was loaded or rejected."""
    input_path = landed_path(data_dir, "order_feed")
    output_dir = scratch_dir(spark, "strict_lake")
    return orders.load_orders_strictly(spark, input_path, output_dir).drop(
        "reason", "bad_value"
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order records that the lake job drops or can't fully parse, with error codes."""
    records = load(spark, data_dir, "order_feed")
    path = scratch_dir(spark, "order_quarantine")
    return audit.quarantine_orders(records, path).drop("customer_id", "email")


def orders_duplicate_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order ids for each deduplication scope."""
    return audit.resolve_duplicates(load(spark, data_dir, "order_feed"))


def orders_financial_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily amounts and record counts between the order files and the written table."""
    records = load(spark, data_dir, "order_feed")
    output_dir = scratch_dir(spark, "lake")
    return audit.publish_reconciled(
        records, output_dir, generate_unique_name("lake_orders"), Run()
    )


def lake_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the catalog table for one month of daily order counts, customer counts and revenue."""
    table = generate_unique_name("lake_orders")
    _publish_orders(spark, data_dir, table)
    return orders.compute_daily_revenue(spark, table, *REVENUE_DAYS)


def lake_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order files in incremental runs and return the resulting lake table."""
    lake = IncrementalLake(spark, scratch_dir(spark, "incremental_lake"))
    for cut_off in MERGE_CUT_OFFS:
        lake.merge(load(spark, data_dir, "order_feed"), before_file=cut_off)
    return lake.orders.read()


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake table's daily files into monthly partitions and summarise each month."""
    daily_orders = maintenance.with_order_month(orders_lake_load(spark, data_dir))
    compacted = maintenance.compact(
        daily_orders, scratch_dir(spark, "monthly_lake"), MONTHLY_LAYOUT
    )
    return maintenance.summarise_months(compacted)


def lake_format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the lake's rows round-trip losslessly through each file format."""
    curated_orders = materialize(
        orders.curate_orders(load(spark, data_dir, "order_feed")), "orders"
    )
    return maintenance.convert_formats(curated_orders, scratch_dir(spark, "formats"))


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted events by schema version and read them back as a single DataFrame."""
    table_names = (
        "partner_deliveries",
        "partner_customers",
        "partner_events",
        "field_rules",
    )
    root = scratch_dir(spark, "versioned_events")
    evolution.write_versions(
        *(load(spark, data_dir, name) for name in table_names), root
    )
    events = evolution.read_versions(spark, root)
    return evolution.extract_string_members(events, "currency", "campaign", "note")


def _publish_orders(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    input_path = landed_path(data_dir, "order_feed")
    return orders.load_orders(spark, input_path, scratch_dir(spark, "lake"), table)
