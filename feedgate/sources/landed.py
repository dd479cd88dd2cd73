"""Raw inputs landed as Parquet tables, one `NAME.parquet` per input."""

from pyspark.sql import DataFrame, SparkSession

from feedgate.operators.layout import repartition_small_input
from feedgate.storage.paths import join_path

CUSTOMER_FIELDS = (
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "country_code",
    "signup_timestamp",
    "status",
    "marketing_consent",
    "lifetime_value",
)
ORDER_FIELDS = ("order_id", "customer_id", "email", "order_date", "amount")


def build_string_schema(fields: tuple[str, ...]) -> str:
    """Build an all-string DDL schema so that malformed values are preserved for validation."""
    return ", ".join(f"{name} string" for name in fields)


SCHEMAS = {
    "partner_deliveries": (
        "delivery_id bigint, partner_id bigint, schema_version int, customers_file string, "
        "events_file string, due_at timestamp, arrived_at timestamp"
    ),
    "partner_customers": f"delivery_id bigint, line_number bigint, {build_string_schema(CUSTOMER_FIELDS)}",
    "partner_events": "delivery_id bigint, line_number bigint, line string",
    "field_rules": (
        "dataset string, schema_version int, ordinal int, field_name string, field_type string, "
        "required boolean, allowed_values array<string>, "
        "value_map array<struct<source_value: string, target_value: string>>, "
        "default_value string, classification string, renamed_from string"
    ),
    "inbox_objects": (
        "upload_id bigint, partner_id bigint, object_name string, arrived_at timestamp, "
        "content binary"
    ),
    "order_feed": f"source_file string, line_number bigint, {build_string_schema(ORDER_FIELDS)}",
    "warehouse_lines": "source_file string, line_number bigint, line string",
    "stream_records": (
        "record_seq bigint, arrived_at timestamp, shard_id string, partition_key string, "
        "stream_event_id string, kinesis struct<data: string>, message_id string, body string"
    ),
    "realtime_lines": "record_seq bigint, arrived_at timestamp, shard_id string, line string",
    "cdc_rows": (
        "change_seq bigint, op string, dms_timestamp timestamp, schema_name string, "
        "table_name string, customer_id string, email string, updated_at timestamp"
    ),
    "cdc_topic": (
        "topic string, topic_partition int, topic_offset bigint, published_at timestamp, "
        "message_key string, message_value string"
    ),
    "source_snapshot": "customer_id string, email string, updated_at timestamp",
    "api_responses": (
        "partner_id bigint, span_start timestamp, page bigint, attempt bigint, status_code int, "
        "span_end timestamp, has_more boolean, body string"
    ),
}


def landed_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table, which may be a single file or a folder."""
    return join_path(data_dir, f"{name}.parquet")


def is_landed(path: str) -> bool:
    """Return whether an input path points to a landed table rather than raw partner files."""
    return path.rstrip("/").endswith(".parquet")


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at `path` with the declared schema of the input `name`."""
    return repartition_small_input(spark.read.schema(SCHEMAS[name]).parquet(path))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the landed table `name` from `data_dir`."""
    return read_landed(spark, landed_path(data_dir, name), name)
