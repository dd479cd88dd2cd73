"""Reference model for the outputs of the envelope and analytics streams."""

import base64
from collections import Counter
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from tests.model import formats as f
from tests.model.formats import group_by
from tests.support import Satisfies


def _deduplicate_records(rows):
    """Deduplicate and sort by `record_seq`, storing each record's delivery count in `copies`."""
    counts = Counter(r.record_seq for r in rows)
    by_seq = {r.record_seq: r for r in rows}
    return [
        SimpleNamespace(**vars(by_seq[seq]), copies=counts[seq])
        for seq in sorted(counts)
    ]


def _decode_payload(record):
    if record.kinesis is None:
        return record.body
    try:
        return base64.b64decode(record.kinesis["data"], validate=True).decode("utf-8")
    except (TypeError, ValueError):
        return None


def _get_first_error(record, payload):
    members = payload if isinstance(payload, dict) else {}
    email = members.get("email", "")
    errors = f.get_failed_codes(
        ("unsupported event source", record.kinesis is None and record.body is None),
        ("malformed payload", payload is f.INVALID),
        ("unprocessable", members is not payload or not isinstance(email, str)),
        ("'email'", "email" not in members),
        ("invalid email", "@" not in str(email)),
        ("'event_id'", not f.get_id_field(members, "event_id")),
    )
    return errors[0] if errors else None


@cache
def records(tables):
    unique_records = _deduplicate_records(tables.stream_records)
    for record in unique_records:
        record.payload = f.as_json(_decode_payload(record))
        record.error = _get_first_error(record, record.payload)
        record.outcome = "quarantined" if record.error else "stored"
        record.event_id = (
            None if record.error else f.get_id_field(record.payload, "event_id")
        )
        record.email = None if record.error else f.trim(record.payload["email"]).lower()
        record.transport_id = record.message_id or record.stream_event_id or None
    return unique_records


def _group_valid_by_event_id(rows):
    return group_by((row for row in rows if not row.error), lambda row: row.event_id)


def _get_invalid_records(tables):
    return [row for row in records(tables) if row.error]


def stream_record_routing(tables):
    return [
        (r.record_seq, r.outcome, r.error, r.event_id, r.email) for r in records(tables)
    ]


def stream_event_store(tables):
    for event_id, (*_, latest) in _group_valid_by_event_id(records(tables)).items():
        customer_id = f.get_id_field(latest.payload, "customer_id")
        amount = f.round_to_cents(
            f.get_number_field(latest.payload, "amount"), digits=18
        )
        yield event_id, latest.record_seq, latest.email, customer_id, amount, sorted(
            latest.payload
        )


def stream_quarantine(tables):
    for row in _get_invalid_records(tables):
        raw = row.body if row.kinesis is None else row.kinesis["data"]
        yield row.record_seq, row.error, row.transport_id, raw, row.arrived_at + timedelta(
            days=4
        )


def stream_retry_list(tables):
    for row in _get_invalid_records(tables):
        if row.error == "unprocessable":
            action = "retry" if row.transport_id else "escalate"
            yield row.record_seq, row.transport_id, action, row.copies


def stream_queue_worker(tables):
    messages = [
        row for row in records(tables) if row.kinesis is None and row.body is not None
    ]
    latest_seqs = {
        rows[-1].record_seq for rows in _group_valid_by_event_id(messages).values()
    }
    for row in messages:
        yield row.record_seq, row.message_id, row.outcome, row.event_id, row.record_seq in latest_seqs


def stream_shard_processor(tables):
    for event_id, rows in _group_valid_by_event_id(
        r for r in records(tables) if r.kinesis is not None
    ).items():
        yield event_id, rows[-1].shard_id, rows[-1].record_seq, rows[-1].payload[
            "email"
        ], len(rows)


def stream_alert_counts(tables):
    hourly_errors = group_by(
        _get_invalid_records(tables),
        lambda row: (f.floor_to_minutes(row.arrived_at, 60), row.error),
    )
    for key, rows in hourly_errors.items():
        yield *key, len(rows), rows[0].record_seq, rows[-1].record_seq


def stream_shard_metrics(tables):
    def get_window_key(row):
        return "queue" if row.shard_id is None else row.shard_id, f.floor_to_minutes(
            row.arrived_at, 10
        )

    for key, rows in group_by(records(tables), get_window_key).items():
        delivered = sum(row.copies for row in rows)
        errors = sum(bool(row.error) for row in rows)
        yield *key, delivered, len(rows), errors, f.percent(errors, len(rows)), rows[
            -1
        ].record_seq


def stream_replay_reconciliation(tables):
    distinct = len(records(tables))
    invalid = len(_get_invalid_records(tables))
    valid = distinct - invalid
    stored = len(_group_valid_by_event_id(records(tables)))
    yield len(
        tables.stream_records
    ), distinct, valid, stored, valid - stored, invalid, invalid, True


def _trim_line(line):
    return line.strip("".join(map(chr, range(33))))


def realtime_normalize(tables):
    return [
        (row.record_seq, row.shard_id, _trim_line(row.line))
        for row in tables.realtime_lines
    ]


@cache
def _events(tables):
    lines = _deduplicate_records(tables.realtime_lines)
    for row in lines:
        members = f.parse_json_object(_trim_line(row.line)) or {}
        row.event_id = f.get_id_field(members, "event_id")
        row.time = f.as_instant(f.get_string_field(members, "event_time"))
        row.category = f.get_string_field(members, "category")
        row.amount = f.round_to_cents(f.get_number_field(members, "amount"), digits=18)
        row.is_late = row.time and row.arrived_at - row.time > timedelta(minutes=10)
    return [row for row in lines if row.event_id and row.time]


def realtime_search_index(tables):
    for event_id, (*_, latest) in group_by(
        _events(tables), lambda row: row.event_id
    ).items():
        yield event_id, latest.time, latest.category, latest.amount, latest.record_seq


def _aggregate_by_minute(events):
    deduplicated = [
        rows[0]
        for rows in group_by(events, lambda row: (row.event_id, row.time)).values()
    ]
    for key, rows in group_by(
        deduplicated, lambda row: (f.floor_to_minutes(row.time, 1), row.category)
    ).items():
        yield *key, len(rows), f.total((r.amount for r in rows), 0), sum(
            r.is_late for r in rows
        )


def realtime_minute_totals(tables):
    return [
        row[:-1]
        for row in _aggregate_by_minute(
            row for row in _events(tables) if not row.is_late
        )
    ]


def realtime_corrected_totals(tables):
    return _aggregate_by_minute(sorted(_events(tables), key=lambda row: row.is_late))


def realtime_late_events(tables):
    for row in _events(tables):
        if row.is_late:
            minute = f.floor_to_minutes(row.time, 1)
            delay = f.to_seconds(row.arrived_at - row.time)
            yield row.record_seq, row.event_id, minute, row.category, row.amount, delay


def _approx_quantile(values, quantile):
    tolerance = 0.005 * len(values) + 1
    target_rank = quantile * len(values)
    allowed = {
        value
        for rank, value in enumerate(values, start=1)
        if abs(rank - target_rank) <= tolerance
    }
    return Satisfies(lambda estimate: estimate in allowed, allowed)


def approx_lag_quantiles(tables):
    hourly_events = group_by(
        _events(tables),
        lambda row: (row.shard_id, f.floor_to_minutes(row.arrived_at, 60)),
    )
    for key, rows in hourly_events.items():
        lags = sorted(
            (row.arrived_at - row.time) // timedelta(milliseconds=1) for row in rows
        )
        yield *key, len(lags), lags[-1], *(
            _approx_quantile(lags, quantile) for quantile in (0.5, 0.95, 0.99)
        )
