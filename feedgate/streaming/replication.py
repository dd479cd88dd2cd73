"""Streaming replication from CDC files or a CDC topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.plans.cdc.replica import Replica
from feedgate.plans.cdc.topic import CUSTOMER_TOPIC, Topic, decode_messages
from feedgate.runs import run_concurrently
from feedgate.storage.paths import join_path
from feedgate.storage.tables import Batch, UpsertTable
from feedgate.streaming.runner import Stream, cached


def start_cdc_file_stream(stream: Stream, replica: Replica) -> StreamingQuery:
    """Start a query that merges each micro-batch of CDC files into the replica's state."""
    return stream.consume("cdc_rows", replica.apply)


class TopicReplica:
    """Stores the change with the highest LSN per key and quarantines invalid messages.

    Deletes stay in `state` as tombstones, so replaying an older change can't restore a deleted key.
    """

    def __init__(self, spark: SparkSession, root: str, topic: Topic = CUSTOMER_TOPIC):
        self.topic = topic
        latest_first = [
            F.desc("lsn"),
            F.desc("topic_offset"),
            F.desc("topic_partition"),
        ]
        self.state = UpsertTable(
            spark, join_path(root, "state"), [topic.key], latest_first
        )
        offset_keys = ["topic_partition", "topic_offset"]
        self.quarantine = UpsertTable(spark, join_path(root, "quarantine"), offset_keys)

    def follow(self, stream: Stream) -> StreamingQuery:
        """Start a query that applies each micro-batch from the topic."""
        return stream.consume("cdc_topic", self._update)

    def read(self) -> DataFrame:
        """Return the current non-deleted rows, each with the `lsn` of its latest change."""
        columns = (
            self.topic.key,
            *self.topic.text_fields,
            *self.topic.time_fields,
            "lsn",
        )
        return self.state.read().where(F.col("kind") != "delete").select(*columns)

    def _update(self, messages_df: DataFrame, batch: Batch) -> None:
        raw_columns = ("published_at", "message_key", "message_value")
        is_invalid = F.col("kind") == "invalid"
        decoded_df = decode_messages(messages_df, self.topic, *raw_columns)
        decoded_df = decoded_df.withColumn(
            "message", F.when(is_invalid, F.struct(*raw_columns))
        )
        with cached(decoded_df.drop(*raw_columns)) as cached_df:
            changes_df = cached_df.dropna(subset="lsn").drop("message")
            invalid_df = cached_df.where(is_invalid).select(
                *self.quarantine.keys, "message.*"
            )
            run_concurrently(
                messages_df.sparkSession,
                lambda: self.state.upsert(changes_df, batch),
                lambda: self.quarantine.upsert(invalid_df, batch),
            )
