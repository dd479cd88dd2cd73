"""Reference validation of partner customer records and event lines."""

from functools import cache
from types import SimpleNamespace

from tests.model import formats as f

FIELDS = (
    "customer_id email first_name last_name country_code signup_timestamp status "
    "marketing_consent lifetime_value"
).split()


def position(row):
    return row.delivery_id, row.line_number


def normalise_customer(raw_values):
    lowercase_fields = ("email", "status", "marketing_consent")
    values = {name: f.trim(raw_values[name]) for name in FIELDS}
    return values | {name: values[name].lower() for name in lowercase_fields}


def is_valid_email(email):
    local_part, _, domain = email.partition("@")
    return (
        local_part
        and "@" not in domain
        and "." in domain[1:-1]
        and not set(email) & set(f.WHITESPACE_CHARS)
    )


def get_customer_rejection_codes(values, is_duplicate):
    lifetime_value = f.as_number(values["lifetime_value"])
    return f.get_failed_codes(
        ("MISSING_CUSTOMER_ID", not values["customer_id"]),
        ("DUPLICATE_CUSTOMER_ID", is_duplicate),
        ("INVALID_EMAIL", not is_valid_email(values["email"])),
        (
            "INVALID_COUNTRY_CODE",
            values["country_code"] not in "DK SE NO DE GB FR NL IT".split(),
        ),
        ("INVALID_STATUS", values["status"] not in ("active", "inactive")),
        (
            "INVALID_MARKETING_CONSENT",
            values["marketing_consent"] not in ("true", "false"),
        ),
        ("INVALID_SIGNUP_TIMESTAMP", not f.as_instant(values["signup_timestamp"])),
        ("INVALID_LIFETIME_VALUE", lifetime_value is None),
        ("NEGATIVE_LIFETIME_VALUE", (lifetime_value or 0) < 0),
    )


@cache
def customers(tables):
    records, first_by_key = [], {}
    for row in sorted(tables.partner_customers, key=position):
        raw_values = {name: getattr(row, name) for name in FIELDS}
        values = normalise_customer(raw_values)
        key = values["customer_id"] or None
        is_duplicate = (
            bool(key)
            and first_by_key.setdefault((row.delivery_id, key), row) is not row
        )
        records.append(
            SimpleNamespace(
                dataset="customers",
                delivery_id=row.delivery_id,
                line_number=row.line_number,
                received=raw_values,
                values=values,
                key=key,
                instant=f.as_instant(values["signup_timestamp"]),
                money=f.as_number(values["lifetime_value"]),
                is_repeat=is_duplicate,
                codes=get_customer_rejection_codes(values, is_duplicate),
            )
        )
    return records


@cache
def events(tables):
    accepted_customer_keys = {
        (row.delivery_id, row.key) for row in filter_accepted(customers(tables))
    }
    records = [_parse_event(row) for row in sorted(tables.partner_events, key=position)]
    first_by_key = {}
    for event in records:
        first = first_by_key.setdefault((event.delivery_id, event.key), event)
        event.is_known = (event.delivery_id, event.customer) in accepted_customer_keys
        if event.values is None:
            is_json = f.as_json(event.received) is not f.INVALID
            event.codes = ["EVENT_NOT_AN_OBJECT" if is_json else "MALFORMED_JSON"]
        else:
            event.codes = _get_event_rejection_codes(
                event, event.key and first is not event
            )
    return records


def objects(tables):
    return [event for event in events(tables) if event.values is not None]


def get_all_records(tables):
    return customers(tables) + events(tables)


def filter_accepted(rows):
    return [row for row in rows if not row.codes]


def filter_rejected(rows):
    return [row for row in rows if row.codes]


def _parse_event(row):
    members = f.parse_json_object(row.line)
    values = {
        name: f.trim(value) if isinstance(value, str) else value
        for name, value in (members or {}).items()
    }
    for name in ("event_type", "source"):
        if f.get_string_field(values, name):
            values[name] = values[name].lower()
    event_type = f.get_string_field(values, "event_type")
    return SimpleNamespace(
        dataset="events",
        delivery_id=row.delivery_id,
        line_number=row.line_number,
        received=row.line,
        values=None if members is None else values,
        key=f.get_id_field(values, "event_id") or None,
        customer=f.get_id_field(values, "customer_id") or None,
        kind=event_type,
        source=f.get_string_field(values, "source"),
        instant=f.as_instant(f.get_string_field(values, "event_timestamp")),
        money=(
            f.get_number_field(values, "amount") if event_type == "purchase" else None
        ),
    )


def _get_event_rejection_codes(event, is_duplicate):
    return f.get_failed_codes(
        ("MISSING_EVENT_ID", not event.key),
        ("DUPLICATE_EVENT_ID", is_duplicate),
        ("MISSING_EVENT_CUSTOMER_ID", not event.customer),
        ("ORPHAN_CUSTOMER_ID", event.customer and not event.is_known),
        (
            "INVALID_EVENT_TYPE",
            event.kind not in "page_view purchase email_open email_click".split(),
        ),
        ("INVALID_EVENT_TIMESTAMP", not event.instant),
        ("INVALID_EVENT_SOURCE", event.source not in ("web", "email", "store")),
        ("INVALID_PURCHASE_AMOUNT", event.kind == "purchase" and event.money is None),
        ("NEGATIVE_PURCHASE_AMOUNT", (event.money or 0) < 0),
    )
