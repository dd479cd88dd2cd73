"""Reference implementations of the specified value formats, written for clarity over speed."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
INVALID = object()


def trim(text):
    return (text or "").strip(WHITESPACE_CHARS)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_failed_codes(*checks):
    return [code for code, failed in checks if failed]


def as_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def as_instant(text):
    time_pattern = r"(\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?"
    pattern = rf"([\d-]+)(?:[T ]{time_pattern}(?:Z|([+-])(\d\d):(\d\d))?)?"
    match = re.fullmatch(pattern, text or "", re.A)
    if not match or not (day := as_date(match[1])):
        return None
    hour, minute, second, offset_hours, offset_minutes = (
        int(match[n] or 0) for n in (2, 3, 4, 7, 8)
    )
    offset = timedelta(hours=offset_hours, minutes=offset_minutes)
    if (
        hour > 23
        or max(minute, second, offset_minutes) > 59
        or offset > timedelta(hours=18)
    ):
        return None
    micros = int((match[5] or "").ljust(6, "0")[:6])
    local_time = datetime(
        day.year, day.month, day.day, hour, minute, second, micros, UTC
    )
    return local_time + offset if match[6] == "-" else local_time - offset


def as_number(text):
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.A)
    return Fraction(Decimal(text)) if is_number else None


def round_to_cents(number, digits=28):
    if number is None:
        return None
    cents = math.floor(abs(Fraction(number)) * 100 + Fraction(1, 2))
    return (
        Decimal(f"{-cents if number < 0 else cents}e-2") if cents < 10**digits else None
    )


def total(amounts, default=None):
    non_null_amounts = [Fraction(amount) for amount in amounts if amount is not None]
    return round_to_cents(sum(non_null_amounts)) if non_null_amounts else default


def percent(numerator, denominator):
    return round_to_cents(Fraction(100 * numerator, denominator) if denominator else 0)


def floor_to_minutes(timestamp, minutes):
    return timestamp.replace(
        minute=timestamp.minute // minutes * minutes, second=0, microsecond=0
    )


def to_seconds(duration):
    return duration // timedelta(seconds=1)


def as_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=as_number,
            parse_constant=int,
        )
    except (ValueError, TypeError):
        return INVALID


def parse_json_object(text):
    value = as_json(text)
    return value if isinstance(value, dict) else None


def type_of(value):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def get_string_field(obj, name):
    return obj.get(name) if isinstance(obj.get(name), str) else None


def get_number_field(obj, name):
    return obj[name] if type_of(obj.get(name)) == "number" else None


def get_id_field(obj, name):
    value = obj.get(name)
    return str(value) if type(value) is int and value else get_string_field(obj, name)


def is_missing(value):
    return value is None or (isinstance(value, str) and not trim(value))


def has_inner_at_sign(text):
    return "@" in text and "@" not in (text[0], text[-1])


def csv_records(text):
    """Parse CSV text into a list of fields per record, or None for a record with malformed quoting."""
    records = []
    fields = [""]
    state = "start"
    is_malformed = False
    for token in [*re.findall(r"\r\n|.", text, re.S), None]:
        if state == "quoted" and token is not None:
            state = "closed" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token in ("\n", "\r\n", None):
            if fields != [""] or state != "start":
                records.append(None if is_malformed or state == "quoted" else fields)
            fields, state, is_malformed = [""], "start", False
        elif token == ",":
            fields.append("")
            state = "start"
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            is_malformed |= state == "closed"
            fields[-1] += token
            state = "plain"
    return records
