"""Reference model for publishing and quarantining partner records."""

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.model import formats as f
from tests.model.formats import group_by
from tests.model.profiles import register, get_field_rules, schema_drift_report
from tests.model.reports import partner_evaluation
from tests.model.verdicts import (
    FIELDS,
    filter_accepted,
    get_customer_rejection_codes,
    customers,
    events,
    get_all_records,
    normalise_customer,
    position,
    filter_rejected,
)
from tests.support import NOT_NULL, Satisfies

CONTROLLED_FIELDS = ("country_code", "status", "marketing_consent")


def _to_typed_values(row):
    """Return the typed values to publish, or None if the amount overflows its decimal precision."""
    amount = f.round_to_cents(row.money, digits=12)
    if amount is None and row.money is not None:
        return None
    if row.dataset == "events":
        return row.customer, row.kind, row.instant, amount, row.source
    strings = (row.values[name] or None for name in FIELDS[1:5])
    consent = row.values["marketing_consent"] == "true"
    return *strings, row.instant, row.values["status"], consent, amount


def _current(rows):
    return {row.key: row for row in filter_accepted(rows) if _to_typed_values(row)}


def publish_validated_customers(tables):
    source_files = {
        delivery_id: row.customers_file for delivery_id, row in register(tables).items()
    }
    for key, row in _current(customers(tables)).items():
        yield key, *_to_typed_values(row), NOT_NULL, source_files.get(
            row.delivery_id
        ), NOT_NULL


def publish_validated_events(tables):
    source_files = {
        delivery_id: row.events_file for delivery_id, row in register(tables).items()
    }
    for key, row in _current(events(tables)).items():
        yield key, *_to_typed_values(row), NOT_NULL, source_files.get(
            row.delivery_id
        ), row.line_number, NOT_NULL


def publish_outcome_counts(tables):
    target_table = {}
    accepted_rows = filter_accepted(get_all_records(tables))
    for key, rows in group_by(
        accepted_rows, lambda row: (row.delivery_id, row.dataset)
    ).items():
        counts = Counter()
        for row in rows:
            incoming = _to_typed_values(row)
            existing = target_table.get((row.dataset, row.key))
            counts[
                (
                    "held"
                    if not incoming
                    else "new" if not existing else incoming == existing
                )
            ] += 1
            target_table[row.dataset, row.key] = incoming or existing
        yield *key, len(rows), counts["new"], counts[False], counts[True], counts[
            "held"
        ]


def publish_rollback(tables):
    cutoff = datetime(2025, 5, 1, tzinfo=UTC)
    rolled_back_ids = {
        delivery_id
        for delivery_id, row in register(tables).items()
        if row.due_at >= cutoff
    }
    after_rollback = _current(
        row for row in customers(tables) if row.delivery_id not in rolled_back_ids
    )
    for key, row in _current(customers(tables)).items():
        if row.delivery_id in rolled_back_ids and key in after_rollback:
            email, *_, lifetime_value = _to_typed_values(after_rollback[key])
            yield key, row.delivery_id, "restored", after_rollback[
                key
            ].delivery_id, email, lifetime_value
        elif row.delivery_id in rolled_back_ids:
            yield key, row.delivery_id, "removed", None, None, None


def partner_delivery_release(tables):
    recommendations = {row[0]: row[-1] for row in partner_evaluation(tables)}
    breaking_delivery_ids = {row[0] for row in schema_drift_report(tables) if row[-1]}
    hold_reasons = {
        delivery_id: f.get_failed_codes(
            ("not_arrived", not delivery.arrived_at),
            ("breaking_schema", delivery_id in breaking_delivery_ids),
            ("nothing_usable", recommendations.get(delivery_id, "stop") == "stop"),
        )
        for delivery_id, delivery in register(tables).items()
    }
    published_tables = (
        _current(row for row in rows if hold_reasons.get(row.delivery_id) == [])
        for rows in (customers(tables), events(tables))
    )
    published_counts = [
        Counter(row.delivery_id for row in table.values()) for table in published_tables
    ]
    rows_by_delivery = group_by(get_all_records(tables), lambda row: row.delivery_id)
    for delivery_id, delivery in register(tables).items():
        rows, status = rows_by_delivery.get(delivery_id, []), (
            "held" if hold_reasons[delivery_id] else "released"
        )
        counts = (
            *map(len, (rows, filter_accepted(rows), filter_rejected(rows))),
            *(counter[delivery_id] for counter in published_counts),
        )
        yield delivery_id, delivery.arrived_at, status, hold_reasons[
            delivery_id
        ], *counts, NOT_NULL


def _json_matcher(values):
    return (
        None
        if values is None
        else Satisfies(lambda text: f.parse_json_object(text) == values, values)
    )


def publish_rejected_records(tables):
    for row in filter_rejected(get_all_records(tables)):
        raw_line = row.received if row.dataset == "events" else None
        yield row.dataset, *position(row), row.codes, _json_matcher(
            row.values
        ), raw_line, NOT_NULL


def _map_controlled_values(row, rules):
    def get_target_value(name):
        entries = (rules[name].value_map if name in rules else None) or []
        value = row.values[name].lower()
        matches = (
            entry
            for entry in entries
            if entry and value and entry["source_value"] == value
        )
        return next(matches, {}).get("target_value")

    return {name: get_target_value(name) for name in CONTROLLED_FIELDS}


def controlled_value_mapping(tables):
    rules = get_field_rules(tables, "customers", 1)
    for row in customers(tables):
        mapped_values = _map_controlled_values(row, rules)
        unmapped_fields = [
            name for name in CONTROLLED_FIELDS if mapped_values[name] is None
        ]
        yield *position(row), *mapped_values.values(), unmapped_fields, bool(
            unmapped_fields
        )


def quarantine_reprocessing(tables):
    rules = get_field_rules(tables, "customers", 1)
    for row in filter_rejected(customers(tables)):
        corrections = {
            name: value
            for name, value in _map_controlled_values(row, rules).items()
            if value is not None
        }
        remaining_codes = get_customer_rejection_codes(
            normalise_customer(row.received | corrections), row.is_repeat
        )
        yield *position(row), row.codes, remaining_codes, not remaining_codes


def null_default_rules(tables):
    rules_by_delivery = {
        delivery_id: get_field_rules(tables, "customers", row.schema_version)
        for delivery_id, row in register(tables).items()
    }
    for row in customers(tables):
        values = {name: f.trim(text) or None for name, text in row.received.items()}
        defaulted_fields, missing_fields = [], []
        for name, rule in sorted(rules_by_delivery.get(row.delivery_id, {}).items()):
            if name in values and values[name] is None:
                values[name] = rule.default_value
                if rule.default_value is not None:
                    defaulted_fields.append(name)
                elif rule.required:
                    missing_fields.append(name)
        output_fields = (
            "first_name",
            "last_name",
            "status",
            "marketing_consent",
            "lifetime_value",
        )
        yield *position(row), *map(
            values.get, output_fields
        ), defaulted_fields, missing_fields


def masked_quarantine(tables):
    rules = get_field_rules(tables, "customers", 1)
    unmasked_fields = {
        name
        for name in rules
        if rules[name].classification in ("identifier", "internal")
    }
    for row in filter_rejected(customers(tables)):
        values = {name: f.trim(row.received[name]) or None for name in FIELDS}
        masked_values = (
            text if name in unmasked_fields else text and "***"
            for name, text in values.items()
        )
        yield *position(row), row.codes, *masked_values


def orphan_event_recheck(tables):
    arrived_deliveries = {
        delivery_id: row
        for delivery_id, row in register(tables).items()
        if row.arrived_at
    }
    customers_by_id = group_by(filter_accepted(customers(tables)), lambda row: row.key)
    for row in events(tables):
        if row.codes != ["ORPHAN_CUSTOMER_ID"]:
            continue
        event_delivery, outcome = arrived_deliveries.get(row.delivery_id), (
            "unmatched",
            None,
            None,
        )
        matches = [
            (customer_delivery.arrived_at, customer_delivery.delivery_id)
            for customer in customers_by_id[row.customer]
            if event_delivery
            and (customer_delivery := arrived_deliveries.get(customer.delivery_id))
            if customer_delivery.partner_id == event_delivery.partner_id
            if customer_delivery.arrived_at
            <= event_delivery.arrived_at + timedelta(days=14)
        ]
        if matches:
            arrived_at, delivery_id = min(matches)
            outcome = (
                "released",
                delivery_id,
                max(arrived_at, event_delivery.arrived_at),
            )
        yield *position(row), row.key, row.customer, *outcome
