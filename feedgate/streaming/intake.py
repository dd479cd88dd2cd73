"""Monitor the inbox and validate each file once it and both of its sidecars have arrived."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgate.functions.times import elapsed
from feedgate.plans.inbox.content import FILE_KEY
from feedgate.plans.inbox.decisions import (
    data_file_name,
    validate_files,
    list_arrivals,
    list_deliveries,
    select_objects_for_files,
)
from feedgate.plans.inbox.file_schema import CUSTOMER_FILES, FileSchema
from feedgate.sources.inbox import FolderInbox
from feedgate.sources.landed import is_landed
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Batch, UpsertTable, Table
from feedgate.streaming.runner import Stream, cached

_DELIVERY_KEYS = ["upload_id", "data_file"]


class InboxIntake:
    """Validates complete deliveries and writes one row per file to `decisions`.

    Incomplete deliveries stay in their upload folders. Pending landed objects are buffered in the
    `waiting` table rather than in streaming state, because they can be large and never time out.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: FileSchema = CUSTOMER_FILES
    ):
        self.schema = schema
        self.decisions = UpsertTable(
            spark, join_path(root, "decisions"), FILE_KEY, ["ready_at"]
        )
        self.waiting = Table(spark, join_path(root, "waiting"))

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start monitoring upload folders or a landed table. Objects may arrive in any order."""
        if is_landed(stream.source):
            return stream.consume("inbox_objects", self._take_in)
        # Poll because Spark's file source skips empty files and would miss the marker files.
        return stream.poll(partial(self._look_into, stream.source))

    def _look_into(self, inbox_path: str) -> None:
        """Read and validate only the complete deliveries that have no decision yet."""
        inbox = FolderInbox(self.decisions.spark, inbox_path)
        ready_df = list_arrivals(inbox.listing).dropna(subset="ready_at")
        if self.decisions.exists():
            ready_df = ready_df.join(self.decisions.read(), FILE_KEY, "left_anti")
            if ready_df.isEmpty():
                return
        self._release(
            inbox.read(select_objects_for_files(inbox.listing, ready_df)), None
        )

    def _release(self, objects_df: DataFrame, batch: Batch | None) -> None:
        decisions_df = validate_files(objects_df, self.schema).dropna(subset="ready_at")
        wait_seconds = elapsed("arrived_at", "ready_at")
        self.decisions.upsert(
            decisions_df.withColumn("wait_seconds", wait_seconds), batch
        )

    def _take_in(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.withColumn("data_file", data_file_name())) as objects_df:
            batch_keys_df = objects_df.select(*_DELIVERY_KEYS).distinct()
            if self.waiting.exists():
                buffered_df = self.waiting.read().join(
                    batch_keys_df, _DELIVERY_KEYS, "left_semi"
                )
                objects_df = objects_df.unionByName(
                    buffered_df.join(objects_df, FILE_KEY, "left_anti")
                )

            self._release(objects_df, batch)
            ready_df = (
                list_deliveries(objects_df).dropna(subset="ready_at").select(*FILE_KEY)
            )
            pending_df = objects_df.join(
                ready_df.toDF(*_DELIVERY_KEYS), _DELIVERY_KEYS, "left_anti"
            )
            self.waiting.replace_where(batch_keys_df, pending_df, batch)
