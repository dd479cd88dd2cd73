"""Decode a CDC topic's JSON messages and measure its replication lag."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.checks import translate
from feedgate.functions.json import as_long, as_member_map, as_string
from feedgate.functions.times import MILLISECOND, elapsed, parse_timestamp, utc_date
from feedgate.operators.layout import computed_once
from feedgate.operators.parsing import parse_json

# Maps the operation codes of log-based connectors to change kinds.
OPERATION_KINDS = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}
# Minimum and maximum epoch milliseconds for the years 1 to 9999.
_VALID_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


@dataclass(frozen=True)
class Topic:
    """A table's CDC topic: its name, row image fields and operation codes."""

    name: str
    key: str
    text_fields: tuple[str, ...] = ()
    time_fields: tuple[str, ...] = ()
    operation_kinds: Mapping[str, str] = field(default_factory=OPERATION_KINDS.copy)


CUSTOMER_TOPIC = Topic(
    "shop.public.customers", "customer_id", ("email",), ("updated_at",)
)


def decode_messages(
    messages_df: DataFrame, topic: Topic, *passthrough_cols: str
) -> DataFrame:
    """Decode each topic message into a typed change record with `kind`, `lsn` and `changed_at`.

    A `tombstone` or `invalid` message keeps only its partition, offset and `passthrough_cols`.
    """
    change = F.col("change")
    row_image = F.col("image")
    source_metadata = F.col("origin")
    kind = F.col("kind")
    is_delete = kind == "delete"
    parsed_df = (
        parse_json(messages_df.where(F.col("topic") == topic.name), "message_value")
        .withColumn(
            "change", F.coalesce(as_member_map(F.col("members")["payload"]), "members")
        )
        .withColumn("kind", translate(as_string(change["op"]), topic.operation_kinds))
        .withColumn(
            "image",
            as_member_map(change[F.when(is_delete, "before").otherwise("after")]),
        )
        .withColumn("origin", as_member_map(change["source"]))
        .withColumns(
            {
                topic.key: as_string(row_image[topic.key]),
                "lsn": as_long(source_metadata["lsn"]),
                "millis": as_long(source_metadata["ts_ms"]),
                **{
                    name: F.when(~is_delete, as_string(row_image[name]))
                    for name in (*topic.text_fields, *topic.time_fields)
                },
            }
        )
    )
    millis = F.col("millis")
    typed_cols = {
        **{name: F.col(name) for name in (topic.key, *topic.text_fields)},
        **{name: parse_timestamp(F.col(name)) for name in topic.time_fields},
        "lsn": F.col("lsn"),
        "changed_at": F.timestamp_millis(
            F.when(millis.between(*_VALID_EPOCH_MILLIS_RANGE), millis)
        ),
    }
    is_change = (
        kind.isNotNull() & F.col(topic.key).isNotNull() & F.col("lsn").isNotNull()
    )
    fallback_kind = F.when(F.col("message_value").isNull(), "tombstone").otherwise(
        "invalid"
    )
    decoded_df = parsed_df.select(
        "topic_partition",
        "topic_offset",
        F.when(is_change, kind).otherwise(fallback_kind).alias("kind"),
        *(F.when(is_change, value).alias(name) for name, value in typed_cols.items()),
        *passthrough_cols,
    )
    return computed_once(decoded_df, "kind", "lsn")


def compute_replication_lag(messages_df: DataFrame, topic: Topic) -> DataFrame:
    """Compute volume, duplicate and invalid counts and max publish lag per day and partition.

    Duplicates of a change are aggregated to one row per day before finding the first occurrence,
    so the window stays small even if a change is republished indefinitely.
    """
    kind = F.col("kind")
    offset = F.col("topic_offset")
    lag_ms = elapsed("changed_at", "published_at", MILLISECOND)
    change_key = ["topic_partition", topic.key, "lsn"]
    is_change = F.col("lsn").isNotNull()
    earliest_offset = F.min("first_offset").over(Window.partitionBy(*change_key))
    duplicate_count = F.when(
        is_change, F.col("copies") - F.col("has_original").cast("int")
    ).otherwise(0)
    return (
        decode_messages(messages_df, topic, "published_at")
        .groupBy(utc_date("published_at").alias("publish_date"), *change_key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(kind == "tombstone").alias("tombstones"),
            F.count_if(kind == "invalid").alias("invalid"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min_by(lag_ms, offset).alias("first_lag"),
        )
        .withColumn(
            "has_original", is_change & (F.col("first_offset") == earliest_offset)
        )
        .groupBy("publish_date", "topic_partition")
        .agg(
            F.sum("copies").alias("message_count"),
            F.sum("tombstones").alias("tombstone_count"),
            F.sum("invalid").alias("invalid_count"),
            F.sum(duplicate_count).alias("repeat_count"),
            F.max(F.when(F.col("has_original"), F.col("first_lag"))).alias(
                "max_lag_ms"
            ),
            F.max("last_offset").alias("last_offset"),
        )
    )
