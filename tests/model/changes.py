"""Reference implementations of the CDC queries, applying one change at a time."""

from datetime import UTC, datetime, timedelta

from tests.model import formats as f
from tests.model.formats import group_by

_MILLISECOND = timedelta(milliseconds=1)


def _group_changes_by_customer(tables, until=None):
    changes = {
        row.change_seq: row
        for row in tables.cdc_rows
        if (row.schema_name, row.table_name) == ("public", "customers")
        if row.op in (None, "I", "U", "D")
        and (until is None or row.dms_timestamp <= until)
    }
    sorted_changes = sorted(
        changes.values(), key=lambda row: (row.dms_timestamp, row.change_seq)
    )
    return group_by(sorted_changes, lambda row: row.customer_id)


def _get_change_values(change):
    return (None, None) if change.op == "D" else (change.email, change.updated_at)


def cdc_stream_apply(tables):
    for key, (*_, latest) in _group_changes_by_customer(tables).items():
        yield key, latest.op == "D", *_get_change_values(
            latest
        ), latest.dms_timestamp, latest.change_seq


def cdc_replica_load(tables):
    return [
        (key, *values)
        for key, is_deleted, *values in cdc_stream_apply(tables)
        if not is_deleted
    ]


def cdc_replica_validation(tables):
    changelogs = _group_changes_by_customer(
        tables, until=datetime(2025, 4, 15, tzinfo=UTC)
    )
    replica = {
        key: changelog[-1]
        for key, changelog in changelogs.items()
        if changelog[-1].op != "D"
    }
    source = {row.customer_id: row for row in tables.source_snapshot}
    for key in replica.keys() | source.keys():
        replica_row, source_row, mismatched_columns = (
            replica.get(key),
            source.get(key),
            [],
        )
        status = "extra_in_replica" if replica_row else "missing_in_replica"
        if replica_row and source_row:
            mismatched_columns = [
                c
                for c in ("email", "updated_at")
                if vars(replica_row)[c] != vars(source_row)[c]
            ]
            status = "different" if mismatched_columns else "match"
        yield key, status, mismatched_columns, source_row and source_row.email, replica_row and replica_row.email


def cdc_customer_history(tables):
    for key, changelog in _group_changes_by_customer(tables).items():
        version, active_row = 0, None
        for change in changelog:
            if active_row and (change.op == "D" or change.email != active_row.email):
                validity_period = (active_row.dms_timestamp, change.dms_timestamp)
                yield key, version, active_row.email, *validity_period, False
                active_row = None
            if not active_row and change.op != "D":
                version, active_row = version + 1, change
        if active_row:
            yield key, version, active_row.email, active_row.dms_timestamp, None, True


def cdc_incremental_extract(tables):
    operations = {
        (False, True): "insert",
        (True, True): "update",
        (True, False): "delete",
    }
    for key, changelog in _group_changes_by_customer(tables).items():
        exists = False
        for day, changes in group_by(
            changelog, lambda row: row.dms_timestamp.date()
        ).items():
            existed, exists = exists, changes[-1].op != "D"
            if existed or exists:
                yield day, key, operations[existed, exists], *_get_change_values(
                    changes[-1]
                ), len(changes)


def _get_nested_object(obj, name):
    return obj[name] if isinstance(obj.get(name), dict) else None


def _decode_message(text):
    envelope = f.parse_json_object(text) or {}
    change = (
        envelope
        if _get_nested_object(envelope, "payload") is None
        else envelope["payload"]
    )
    event_types = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}
    event_type = event_types.get(f.get_string_field(change, "op"))
    row_image = (
        _get_nested_object(change, "before" if event_type == "delete" else "after")
        or {}
    )
    source = _get_nested_object(change, "source") or {}
    key = f.get_string_field(row_image, "customer_id")
    lsn = source.get("lsn")
    ts_ms = source.get("ts_ms")
    if (
        not event_type
        or key is None
        or type(lsn) is not int
        or not -(2**63) <= lsn < 2**63
    ):
        return "tombstone" if text is None else "invalid", None, None, None, None, None
    values = {} if event_type == "delete" else row_image
    is_valid_ts = type(ts_ms) is int and abs(ts_ms) < 10**13
    changed_at = (
        datetime(1970, 1, 1, tzinfo=UTC) + ts_ms * _MILLISECOND if is_valid_ts else None
    )
    updated_at = f.as_instant(f.get_string_field(values, "updated_at"))
    return (
        event_type,
        key,
        f.get_string_field(values, "email"),
        updated_at,
        lsn,
        changed_at,
    )


def _decode_topic_messages(tables):
    messages = [row for row in tables.cdc_topic if row.topic == "shop.public.customers"]
    sorted_messages = sorted(
        messages, key=lambda row: (row.topic_offset, row.topic_partition)
    )
    return [(row, _decode_message(row.message_value)) for row in sorted_messages]


def cdc_topic_decode(tables):
    return [
        (row.topic_partition, row.topic_offset, *change)
        for row, change in _decode_topic_messages(tables)
    ]


def cdc_topic_replica(tables):
    changes = [
        change for _, change in _decode_topic_messages(tables) if change[4] is not None
    ]
    latest_by_key = {
        change[1]: change for change in sorted(changes, key=lambda change: change[4])
    }
    return [change[1:5] for change in latest_by_key.values() if change[0] != "delete"]


def cdc_replication_lag(tables):
    seen, entries = set(), []
    for row, (event_type, key, _, _, lsn, changed_at) in _decode_topic_messages(tables):
        is_duplicate = lsn is not None and (row.topic_partition, key, lsn) in seen
        seen.add((row.topic_partition, key, lsn))
        lag_ms = (
            (row.published_at - changed_at) // _MILLISECOND
            if changed_at and not is_duplicate
            else None
        )
        group_key = (row.published_at.date(), row.topic_partition)
        entries.append(
            (
                group_key,
                "repeat" if is_duplicate else event_type,
                lag_ms,
                row.topic_offset,
            )
        )
    for group_key, rows in group_by(entries, lambda entry: entry[0]).items():
        _, event_types, lags, offsets = zip(*rows, strict=True)
        counts = map(event_types.count, ("tombstone", "invalid", "repeat"))
        yield *group_key, len(rows), *counts, max(
            set(lags) - {None}, default=None
        ), max(offsets)


def cdc_feed_comparison(tables):
    file_changes = (
        change
        for changelog in _group_changes_by_customer(tables).values()
        for change in changelog
    )
    file_feed = {
        (row.customer_id, row.change_seq): row.dms_timestamp for row in file_changes
    }
    topic_changes = (
        change for _, change in _decode_topic_messages(tables) if change[4] is not None
    )
    topic_feed = group_by(topic_changes, lambda change: (change[1], change[4]))

    def get_change_date(key):
        timestamps = (
            [file_feed[key]]
            if key in file_feed
            else [change[5] for change in topic_feed[key] if change[5]]
        )
        return min(timestamps).date() if timestamps else None

    for change_date, keys in group_by(
        file_feed.keys() | topic_feed.keys(), get_change_date
    ).items():
        missing = [set(keys) - feed.keys() for feed in (file_feed, topic_feed)]
        first_missing_lsn = min(
            (lsn for _, lsn in missing[0] | missing[1]), default=None
        )
        yield change_date, len(keys) - sum(map(len, missing)), *map(
            len, missing
        ), first_missing_lsn
