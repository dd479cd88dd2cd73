"""Streaming sources, always read from the earliest record."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.sources.landed import SCHEMAS, is_landed
from feedgate.storage.paths import exists

KAFKA_PREFIX = "kafka://"
_MAX_PARTITIONS = 100_000


def read_stream(
    spark: SparkSession,
    source: str,
    name: str,
    batch_limit: int | None = None,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the input `name` as a stream with its declared schema.

    The source is a folder that receives files, a landed table, or `kafka://SERVERS/TOPIC`.
    `batch_limit` caps the number of files or Kafka records per micro-batch.
    If it is unset, `batch_bytes` caps the total file size per micro-batch.
    """
    if source.startswith(KAFKA_PREFIX):
        options = kafka_options(source, batch_limit)
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**options).load(), name
        )
    reader = spark.readStream.format(file_format).schema(SCHEMAS[name])
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    is_table = is_landed(source) and exists(spark, source)
    return reader.load(_to_glob_pattern(source) if is_table else source)


def kafka_options(source: str, batch_limit: int | None = None) -> dict[str, str]:
    """Build the Spark Kafka connector options for `kafka://SERVERS/TOPIC`."""
    servers, _, topic = source.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_PREFIX}SERVERS/TOPIC, got {source!r}")
    rate_limit_options = (
        {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **rate_limit_options,
    }


def parse_kafka_records(kafka_df: DataFrame, name: str) -> DataFrame:
    """Map Kafka connector records to the declared schema of the input `name`.

    Partitions map to shards. `record_seq` is unique per topic but ordered only within a partition,
    so all versions of an event must be published with the same key.
    """
    partition = F.col("partition")
    offset = F.col("offset")
    key = F.col("key").cast("string")
    value = F.col("value").cast("string")
    shard_id = F.concat_ws("-", "topic", partition)
    column_exprs = {
        "topic": F.col("topic"),
        "topic_partition": partition,
        "topic_offset": offset,
        "published_at": F.col("timestamp"),
        "message_key": key,
        "message_value": value,
        "record_seq": offset * _MAX_PARTITIONS + partition,
        "arrived_at": F.col("timestamp"),
        "shard_id": shard_id,
        "line": F.coalesce(value, F.lit("")),
        "partition_key": key,
        "stream_event_id": F.concat_ws(":", shard_id, offset),
        "kinesis": F.struct(F.translate(F.base64("value"), "\r\n", "").alias("data")),
        "message_id": F.lit(None).cast("string"),
        "body": F.lit(None).cast("string"),
    }
    required_columns = StructType.fromDDL(SCHEMAS[name]).names
    if not column_exprs.keys() >= set(required_columns):
        raise ValueError(f"{name} can't be read from a topic")
    return kafka_df.select(
        *(column_exprs[column].alias(column) for column in required_columns)
    )


def _to_glob_pattern(path: str) -> str:
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    folder, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(folder, f"{{{name}}}")
