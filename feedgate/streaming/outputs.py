"""Sink tables that envelopes are routed to after validation.

Each table is keyed by a field of the record, so redeliveries and full replays add no duplicates.
The exception is the retry list, which counts deliveries and is therefore idempotent per batch.
"""

from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import add_duration
from feedgate.storage.tables import Batch, UpsertTable, Table
from feedgate.streaming.envelopes import (
    ENVELOPE_FIELDS,
    UNPROCESSABLE,
    matches_input_mode,
    record_id,
)

QUARANTINE_RETENTION = timedelta(seconds=345_600)


class Sink(Protocol):
    """A destination for micro-batches of validated envelopes."""

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        """Write the rows relevant to this sink. Must be idempotent for a given batch."""


class EventStore(UpsertTable):
    """Stores the latest valid payload for each event."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["event_id"], [F.desc("record_seq")])

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        columns = ("email", "customer_id", "amount", "member_names", "payload")
        valid_df = validated_df.where(F.col("error").isNull())
        self.upsert(
            valid_df.select("event_id", "shard_id", "record_seq", *columns), batch
        )


class Quarantine(UpsertTable):
    """Stores each invalid record with its error and full envelope. Expiry is computed on read."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["record_seq"])

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        self.upsert(
            validated_df.dropna(subset="error").select(*ENVELOPE_FIELDS, "error"), batch
        )

    def entries(self, retention: timedelta = QUARANTINE_RETENTION) -> DataFrame:
        """Return quarantined rows with `record_id`, undecoded `raw_payload` and `expires_at`."""
        raw_payload = F.when(
            matches_input_mode("stream"), F.col("kinesis.data")
        ).otherwise(F.col("body"))
        return self.read().withColumns(
            {
                "record_id": record_id(),
                "raw_payload": raw_payload,
                "expires_at": add_duration("arrived_at", retention),
            }
        )


class Alerts(UpsertTable):
    """Stores one alert per invalid record. Alerts identify the record but omit its payload."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["record_seq"])

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        columns = ("record_seq", record_id().alias("record_id"), "arrived_at", "error")
        self.upsert(validated_df.dropna(subset="error").select(*columns), batch)


class Receipts(UpsertTable):
    """Stores the processing outcome of each record."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["record_seq"])

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        columns = ("record_seq", "message_id", "outcome", "error", "event_id", "email")
        self.upsert(validated_df.select(*columns), batch)


class RetryList(Table):
    """Stores each batch's unprocessable records, excluding ordinary validation failures."""

    def write(self, validated_df: DataFrame, batch: Batch) -> None:
        failures_df = (
            validated_df.where(F.col("error") == UNPROCESSABLE)
            .groupBy("record_seq", record_id().alias("item_identifier"))
            .agg(F.count("*").alias("deliveries"))
        )
        self.append(failures_df.withColumn("batch_number", F.lit(batch.number)), batch)

    def failures(self) -> DataFrame:
        """Return one row per failed record. Those with no ID can't be retried and are escalated."""
        action = F.when(F.col("item_identifier").isNull(), "escalate").otherwise(
            "retry"
        )
        return (
            self.read()
            .groupBy("record_seq", "item_identifier", action.alias("action"))
            .agg(F.sum("deliveries").alias("times_delivered"))
        )

    def due(self, max_deliveries: int = 3) -> DataFrame:
        """Return the failures eligible for retry. The rest stay quarantined permanently."""
        has_attempts_left = F.col("times_delivered") < max_deliveries
        return self.failures().where((F.col("action") == "retry") & has_attempts_left)
