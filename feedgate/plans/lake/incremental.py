"""Update the lake incrementally with scheduled runs that merge only unprocessed order files."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.csv_blocks import select_file_contents
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.plans.lake.orders import ARRIVAL_ORDER, cast_orders
from feedgate.runs import Run, run_concurrently
from feedgate.sources.csv_files import STATUS_READABLE, parse_csv_feed
from feedgate.sources.landed import ORDER_FIELDS
from feedgate.storage.objects import list_objects, read_objects
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize, scratch_scope
from feedgate.storage.tables import Batch, UpsertTable, Table

_WRITER = "order_merge"


class IncrementalLake:
    """An orders table partitioned by date, with a log of merged files and a quarantine table.

    A run first logs its files under its run number and commits the orders last, under the same
    number. Files count as merged only once that commit exists, so a run that fails at any point
    can be retried without counting a file twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.orders = Table(spark, join_path(root, "orders"), partition_by="order_date")
        self.files = Table(spark, join_path(root, "merged_files"))
        self.quarantine = UpsertTable(
            spark, join_path(root, "without_order_id"), ARRIVAL_ORDER
        )
        self.unreadable = Table(spark, join_path(root, "unreadable_files"))

    def merge_folder(self, folder: str, files_per_run: int = 10_000) -> None:
        """Merge a folder's CSV files, tracked by file name. Merged files are not read again.

        Unreadable files are logged in `unreadable` and retried on the next call.
        """
        file_names = list_objects(self.spark, folder, depth=0).select(
            F.col("key").alias("source_file")
        )
        new_files = materialize(self._unseen(file_names), "unseen_files")
        for file_batch in batched(new_files.toLocalIterator(), files_per_run):
            files = self.spark.createDataFrame(file_batch, new_files.schema)
            blocks = read_objects(files.withColumn("key", F.col("source_file")), folder)
            with scratch_scope(self.spark):
                feed = parse_csv_feed(
                    materialize(select_file_contents(blocks, "source_file"), "files"),
                    ORDER_FIELDS,
                )
                is_readable = F.col("status") == STATUS_READABLE
                self.unreadable.append(Run().stamp(feed.files.where(~is_readable)))
                records = feed.records.select(*ARRIVAL_ORDER, *ORDER_FIELDS)
                self._merge_files(feed.files.where(is_readable), records)

    def merge(self, records: DataFrame, before_file: str | None = None) -> None:
        """Merge a landed feed's new files, optionally only those that sort before `before_file`.

        New files are found by scanning only the file names. Their name range is then pushed down
        as a filter on the full scan.
        """
        source_file = F.col("source_file")
        if before_file is not None:
            records = records.where(source_file < before_file)
        new_files = materialize(
            self._unseen(records.select(source_file).distinct()), "unseen_files"
        )
        if self.files.exists():
            in_range = records.where(
                source_file.between(
                    *new_files.agg(F.min(source_file), F.max(source_file)).first()
                )
            )
            records = materialize(
                lookup(in_range, new_files, ["source_file"], "left_semi"), "records"
            )
        self._merge_files(new_files, records)

    def _next_run(self) -> int:
        return self.orders.last_batch(_WRITER) + 1

    def _unseen(self, files: DataFrame) -> DataFrame:
        if not self.files.exists():
            return files
        merged_files = self.files.read().where(F.col("run_number") < self._next_run())
        return files.join(merged_files, "source_file", "left_anti")

    def _merge_files(self, files: DataFrame, records: DataFrame) -> None:
        """Upsert orders, keeping the record from the latest file for each order id.

        Only the date partitions that previously held the updated orders are rewritten.
        """
        batch = Batch(_WRITER, self._next_run())
        batch_files = files.select(
            "source_file", F.lit(batch.number).alias("run_number")
        )
        has_id = F.col("order_id").isNotNull()
        changes, *_ = run_concurrently(
            self.spark,
            lambda: materialize(
                _latest(_deduplicate_within_files(records.where(has_id))), "orders"
            ),
            lambda: self.files.replace_where(
                F.col("run_number") >= batch.number, batch_files
            ),
            lambda: self.quarantine.upsert(records.where(~has_id)),
        )
        changed_ids = changes.select("order_id")
        affected_dates = []
        if self.orders.exists():
            matched_orders = lookup(
                self.orders.read(), changed_ids, ["order_id"], "left_semi"
            )
            affected_dates = self.orders.days_of(matched_orders)
            existing_orders = lookup(
                self.orders.read(affected_dates), changed_ids, ["order_id"], "left_semi"
            )
            changes = _latest(changes.unionByName(existing_orders))
        self.orders.replace_where(changed_ids, changes, batch, affected_dates)


def _deduplicate_within_files(records: DataFrame) -> DataFrame:
    deduplicated = get_first_per_key(
        records, ["order_id", "source_file"], ["line_number"]
    )
    file_count = F.lit(1).cast("bigint").alias("file_count")
    return cast_orders(deduplicated).select(*ORDER_FIELDS, "source_file", file_count)


def _latest(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*ORDER_FIELDS, "source_file"), "source_file")
    return (
        versions.groupBy("order_id")
        .agg(latest.alias("latest"), F.sum("file_count").alias("file_count"))
        .select("latest.*", "file_count")
    )
