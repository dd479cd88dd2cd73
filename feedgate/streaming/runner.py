"""Structured Streaming helpers for sources, triggers and micro-batch processing."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgate.functions.numbers import floor_divide
from feedgate.functions.times import utc_date
from feedgate.operators.joins import lookup
from feedgate.operators.layout import repartition_micro_batch
from feedgate.operators.ordered import with_row_number
from feedgate.sources.streams import read_stream
from feedgate.storage.paths import join_path, read_text
from feedgate.storage.scratch import materialize, scratch_scope
from feedgate.storage.tables import Batch, Table

BatchHandler = Callable[[DataFrame, Batch], None]
WINDOW_DATE_COLUMN = "window_date"
CHUNK_COLUMN = "portion"


@dataclass(frozen=True)
class Stream:
    """A streaming source with the checkpoint location and trigger settings of one job.

    See `read_stream` for the source, format and batch limits. Without an `interval` such as
    `"10 seconds"`, the job processes all available data and then terminates. A job restarted
    with the same `checkpoint` resumes after its last committed batch.
    """

    spark: SparkSession
    source: str
    checkpoint: str
    batch_limit: int | None = None
    interval: str | None = None
    file_format: str = "parquet"
    batch_bytes: int | None = 256 * 1024**3

    def read(self, input_name: str) -> DataFrame:
        """Read the source as a streaming DataFrame with the schema declared for `input_name`."""
        return read_stream(
            self.spark,
            self.source,
            input_name,
            self.batch_limit,
            self.file_format,
            self.batch_bytes,
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this stream's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def consume(self, input_name: str, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` on each micro-batch of `input_name`, committing after it returns."""
        return self.process(
            self.read(input_name),
            lambda rows, batch: handler(repartition_micro_batch(rows), batch),
        )

    def process(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch of `rows`, then release the batch's scratch space."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, self.batch(batch_id))

        return self.start(
            rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def poll(self, callback: Callable[[], None]) -> StreamingQuery:
        """Call `callback` on every trigger, to poll a source that Spark has no reader for."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.process(ticks, lambda *_: callback())

    def batch(self, batch_id: int) -> Batch:
        """Return a batch identifier stable across restarts. A new checkpoint gets a new writer ID."""
        metadata = json.loads(
            read_text(self.spark, join_path(self.checkpoint, "metadata"))
        )
        return Batch(metadata["id"], batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for multiple writes. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_chunk_index(
    rows: DataFrame, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Add a zero-based `CHUNK_COLUMN` that groups the ordered rows into chunks of `chunk_size`."""
    numbered_df = with_row_number(rows, [], order_by, CHUNK_COLUMN)
    return numbered_df.withColumn(
        CHUNK_COLUMN, floor_divide(F.col(CHUNK_COLUMN) - 1, chunk_size)
    )


def build_chunked_handler(
    handler: BatchHandler, max_records: int, sequence_column: str
) -> BatchHandler:
    """Wrap `handler` so that it receives at most `max_records` rows at a time, in stream order.

    A file source can limit a batch only by whole files, regardless of their size.
    """

    def process_chunks(rows: DataFrame, batch: Batch) -> None:
        row_count = rows.count()
        if row_count <= max_records:
            handler(rows, batch)
            return
        chunked_df = materialize(
            with_chunk_index(rows, [sequence_column], max_records),
            "portions",
            CHUNK_COLUMN,
        )
        for index, offset in enumerate(range(0, row_count, max_records)):
            chunk_df = repartition_micro_batch(
                chunked_df.where(F.col(CHUNK_COLUMN) == index).drop(CHUNK_COLUMN)
            )
            handler(
                chunk_df, Batch(f"{batch.writer}/{offset}+{max_records}", batch.number)
            )

    return process_chunks


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for a query to finish and commit its current batch, then stop it."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress["batchId"] if progress else None

    initial_batch_id = get_last_batch_id()
    while not query.awaitTermination(0.05):
        if get_last_batch_id() != initial_batch_id or query.status[
            "message"
        ].startswith("Waiting"):
            query.stop()


def refresh_windows(
    totals: Table,
    facts: Table,
    batch_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Recompute the totals from the stored `facts` for each `window_start` in the batch.

    Unlike a watermark, this never drops late rows, and unlike unbounded state, it keeps nothing on
    executors. Both tables are partitioned by `WINDOW_DATE_COLUMN`; only affected dates are read.
    """
    affected_windows = batch_df.select("window_start").distinct()
    dates = facts.days_of(batch_df)
    updated_totals = aggregate(
        lookup(facts.read(dates), affected_windows, ["window_start"], "left_semi")
    )
    totals.replace_where(
        affected_windows, with_window_date(updated_totals), batch, dates
    )


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add `WINDOW_DATE_COLUMN`, the UTC date of each row's `window_start`."""
    return windows.withColumn(WINDOW_DATE_COLUMN, utc_date("window_start"))
