"""Decode stream and queue envelopes and validate their payloads, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import first_failure
from feedgate.functions.json import (
    get_id_member,
    get_number_member,
    as_string,
    transform_string_members,
)
from feedgate.functions.numbers import parse_decimal
from feedgate.functions.text import folded, null_if_empty
from feedgate.operators.parsing import parse_json

UNPROCESSABLE = "unprocessable"
ENVELOPE_FIELDS = (
    "record_seq",
    "arrived_at",
    "shard_id",
    "partition_key",
    "stream_event_id",
    "kinesis",
    "message_id",
    "body",
)


def matches_input_mode(input_mode: str) -> Column:
    """Return a predicate matching envelopes from the sharded `stream` or the `queue`."""
    if input_mode == "stream":
        return F.col("kinesis").isNotNull()
    if input_mode == "queue":
        return F.col("kinesis").isNull() & F.col("body").isNotNull()
    raise ValueError(f"input mode must be stream or queue, not {input_mode!r}")


def record_id() -> Column:
    """Return the envelope's transport-assigned ID, or null if it has none."""
    return F.coalesce(null_if_empty("message_id"), null_if_empty("stream_event_id"))


def validate_envelopes(envelopes_df: DataFrame, normalise: bool = True) -> DataFrame:
    """Validate each envelope, adding `outcome`, `error` and, for valid records, the event fields.

    The event fields are `event_id`, `email`, `customer_id`, `amount`, `member_names` and the full
    `payload`. With `normalise`, the email is trimmed and lower-cased, including in the payload.
    Invalid payloads never raise, so one bad record can't block the others.
    """
    members = F.col("members")
    raw_email = F.col("email")
    error = first_failure(
        {
            "unsupported event source": matches_input_mode("stream")
            | matches_input_mode("queue"),
            "malformed payload": F.col("is_json"),
            UNPROCESSABLE: members.isNotNull()
            & (raw_email.isNotNull() | members["email"].isNull()),
            "'email'": raw_email.isNotNull(),
            "invalid email": raw_email.contains("@"),
            "'event_id'": F.col("event_id") != "",
        }
    )
    event_columns = {
        "event_id": F.col("event_id"),
        "email": folded(raw_email) if normalise else raw_email,
        "customer_id": get_id_member("customer_id", "payload"),
        "amount": parse_decimal(F.col("amount")),
        "member_names": F.sort_array(F.map_keys(members)),
        "payload": _normalise_payload_email() if normalise else F.col("payload"),
    }
    is_valid = F.col("error").isNull()
    return (
        parse_json(envelopes_df.withColumn("payload", _decode_payload()), "payload")
        .withColumns(
            {
                "event_id": get_id_member("event_id", "payload"),
                "email": as_string(members["email"]),
                "amount": get_number_member("amount", "payload"),
            }
        )
        .withColumn("error", error)
        .select(
            *envelopes_df.columns,
            F.when(is_valid, "stored").otherwise("quarantined").alias("outcome"),
            "error",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in event_columns.items()
            ),
        )
    )


def _decode_payload() -> Column:
    data = F.col("kinesis.data")
    is_base64 = (F.length(data) % 4 == 0) & data.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    decoded = F.when(is_base64, F.try_validate_utf8(F.unbase64(data).cast("string")))
    return F.when(matches_input_mode("stream"), decoded).otherwise(F.col("body"))


def _normalise_payload_email() -> Column:
    normalised = transform_string_members(
        "payload",
        lambda name, value: F.when(name == "email", folded(value)).otherwise(value),
    )
    return F.when(folded("email") == F.col("email"), F.col("payload")).otherwise(
        normalised
    )
