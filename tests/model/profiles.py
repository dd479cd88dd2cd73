"""Reference model for profiling partner data and validating it against the declared schemas."""

import re
from collections import Counter

from tests.model import formats as f
from tests.model.formats import group_by, percent
from tests.model.verdicts import FIELDS, filter_accepted, customers, objects, position
from tests.support import approx_count


def get_field_rules(tables, dataset, version):
    return {
        rule.field_name: rule
        for rule in tables.field_rules
        if (rule.dataset, rule.schema_version) == (dataset, version)
    }


def register(tables):
    return {row.delivery_id: row for row in tables.partner_deliveries}


def customer_column_profile(tables):
    for delivery_id, rows in group_by(
        customers(tables), lambda row: row.delivery_id
    ).items():
        for name in FIELDS:
            values = [row.values[name] for row in rows if row.values[name]]
            if name == "lifetime_value":
                values = [
                    text if f.as_number(text) is None else f.as_number(text)
                    for text in values
                ]
            missing_count = len(rows) - len(values)
            yield delivery_id, name, len(rows), missing_count, percent(
                missing_count, len(rows)
            ), len(set(values))


def _to_comparison_key(value):
    if isinstance(value, dict):
        return frozenset(
            (name, _to_comparison_key(nested_value))
            for name, nested_value in value.items()
        )
    return f.type_of(value), (
        tuple(map(_to_comparison_key, value)) if isinstance(value, list) else value
    )


def _group_values_by_field(rows):
    pairs_by_field = group_by(
        (pair for row in rows for pair in row.items()), lambda pair: pair[0]
    )
    return {
        name: [value for _, value in pairs] for name, pairs in pairs_by_field.items()
    }


def event_member_profile(tables):
    for delivery_id, rows in group_by(
        objects(tables), lambda row: row.delivery_id
    ).items():
        for name, values in _group_values_by_field(row.values for row in rows).items():
            non_missing = [
                _to_comparison_key(value) for value in values if not f.is_missing(value)
            ]
            types = sorted(set(map(f.type_of, values)))
            yield delivery_id, name, len(rows), len(rows) - len(non_missing), len(
                set(non_missing)
            ), types


def event_schema_variants(tables):
    def get_schema_signature(row):
        return tuple(
            f"{name}:{f.type_of(row.values[name])}" for name in sorted(row.values)
        )

    for signature, rows in group_by(objects(tables), get_schema_signature).items():
        delivery_ids = {row.delivery_id for row in rows}
        yield signature, len(rows), len(delivery_ids), min(delivery_ids)


def _group_strings_by_field(rows):
    for name, values in _group_values_by_field(rows).items():
        if strings := [
            f.trim(value)
            for value in values
            if isinstance(value, str) and f.trim(value)
        ]:
            yield name, strings


def _parse_raw_events(events):
    return [f.parse_json_object(event.received) for event in events]


def approx_member_distincts(tables):
    for name, strings in _group_strings_by_field(_parse_raw_events(objects(tables))):
        yield name, len(strings), approx_count(len(set(strings)))


def delivery_date_ranges(tables):
    records = customers(tables) + objects(tables)
    for key, rows in group_by(
        records, lambda row: (row.delivery_id, row.dataset)
    ).items():
        timestamps = [row.instant for row in rows if row.instant]
        time_range = (min(timestamps), max(timestamps)) if timestamps else (None, None)
        yield *key, len(rows), len({row.key for row in rows} - {None}), len(
            timestamps
        ), *time_range


def duplicate_key_report(tables):
    records = customers(tables) + objects(tables)
    for key, rows in group_by(
        records, lambda row: (row.delivery_id, row.dataset, row.key)
    ).items():
        if key[2] and len(rows) > 1:
            all_identical = all(row.received == rows[0].received for row in rows)
            yield *key, len(rows), rows[0].line_number, rows[
                -1
            ].line_number, all_identical


def missing_values_by_segment(tables):
    event_fields = (
        "event_id",
        "customer_id",
        "event_type",
        "event_timestamp",
        "amount",
        "source",
    )
    for dataset, field_names, segments in (
        (
            "customers",
            FIELDS,
            group_by(customers(tables), lambda row: row.values["country_code"]),
        ),
        ("events", event_fields, group_by(objects(tables), lambda row: row.kind or "")),
    ):
        for segment, rows in segments.items():
            for name in field_names:
                missing_count = sum(f.is_missing(row.values.get(name)) for row in rows)
                yield dataset, segment, name, len(rows), missing_count, percent(
                    missing_count, len(rows)
                )


def sensitive_data_scan(tables):
    rules = sorted(tables.field_rules, key=lambda rule: rule.schema_version)
    classifications = {
        (rule.dataset, rule.field_name): rule.classification for rule in rules
    }
    email_pattern = re.compile(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}")
    for dataset, rows in (
        ("customers", [row.received for row in customers(tables)]),
        ("events", _parse_raw_events(objects(tables))),
    ):
        for name, strings in _group_strings_by_field(rows):
            classification = classifications.get((dataset, name), "undeclared")
            match_count = sum(bool(email_pattern.search(text)) for text in strings)
            is_exposed = match_count > 0 and classification not in (
                "personal",
                "sensitive",
            )
            yield dataset, name, classification, len(strings), match_count, is_exposed


def find_violation(rule, is_missing, type_checks, text):
    if is_missing:
        return "required_value_missing" if rule.required else None
    if not type_checks.get(rule.field_type, True):
        return "invalid_type"
    if text is not None and rule.allowed_values is not None:
        allowed_values = [
            value.lower() for value in rule.allowed_values if value is not None
        ]
        return None if text.lower() in allowed_values else "value_not_allowed"
    return None


def _get_events_with_rules(tables):
    deliveries = register(tables)
    for delivery_id, rows in group_by(
        objects(tables), lambda row: row.delivery_id
    ).items():
        if delivery_id in deliveries:
            version = deliveries[delivery_id].schema_version
            yield deliveries[delivery_id], rows, get_field_rules(
                tables, "events", version
            )


def _find_field_violations(payload, rules):
    for name, rule in rules.items():
        json_type = f.type_of(payload.get(name))
        text = f.trim(payload[name]) if json_type == "string" else None
        type_checks = {
            expected: json_type == expected
            for expected in ("string", "boolean", "object")
        }
        type_checks["decimal"] = json_type == "number"
        type_checks["email"] = text and f.has_inner_at_sign(text)
        type_checks["timestamp"] = f.as_instant(text)
        if reason := find_violation(
            rule, f.is_missing(payload.get(name)), type_checks, text
        ):
            yield name, reason


def event_contract_check(tables):
    for _, rows, rules in _get_events_with_rules(tables):
        for row, payload in zip(rows, _parse_raw_events(rows), strict=True):
            for violation in _find_field_violations(payload, rules):
                yield *position(row), *violation


def schema_upgrade_readiness(tables):
    versions = sorted(
        rule.schema_version for rule in tables.field_rules if rule.dataset == "events"
    )
    new_violations = []
    for delivery, rows, rules in _get_events_with_rules(tables):
        next_version = next(
            (version for version in versions if version > delivery.schema_version), None
        )
        upgrade = (delivery.partner_id, delivery.schema_version, next_version)
        next_rules = get_field_rules(tables, "events", next_version)
        for payload in _parse_raw_events(rows):
            current_violations = dict(_find_field_violations(payload, rules))
            for name, reason in _find_field_violations(payload, next_rules):
                if name not in current_violations:
                    new_violations.append(
                        ((*upgrade, name, reason), delivery.delivery_id)
                    )
    for key, group in group_by(new_violations, lambda violation: violation[0]).items():
        yield *key, len(group), len(set(group))


def schema_drift_report(tables):
    for delivery, rows, rules in _get_events_with_rules(tables):
        field_counts = Counter(name for row in rows for name in row.values)
        row_count = len(rows)
        for name in field_counts.keys() - rules.keys():
            yield delivery.delivery_id, name, "undeclared", field_counts[
                name
            ], row_count, False
        for name, rule in rules.items():
            if rule.required and (absent_count := row_count - field_counts[name]):
                yield delivery.delivery_id, name, "required_absent", absent_count, row_count, absent_count == row_count


def lake_schema_evolution(tables):
    for delivery, rows, rules in _get_events_with_rules(tables):
        for row in filter_accepted(rows):
            values = (
                (
                    (f.get_string_field(row.values, name) or None)
                    if name in rules
                    else None
                )
                for name in ("currency", "campaign", "note")
            )
            yield *position(row), delivery.schema_version, row.key, *values


def schema_change_classification(tables):
    for dataset, rules in group_by(
        tables.field_rules, lambda rule: rule.dataset
    ).items():
        versions = sorted({rule.schema_version for rule in rules})
        for old_version, new_version in zip(versions, versions[1:], strict=False):
            old_rules = get_field_rules(tables, dataset, old_version)
            retained_fields = set()
            for name, rule in get_field_rules(tables, dataset, new_version).items():
                old_rule = old_rules.get(rule.renamed_from) or old_rules.get(name)
                retained_fields.add(old_rule and old_rule.field_name)
                for change in f.get_failed_codes(
                    ("added", not old_rule),
                    ("renamed", old_rule and old_rule.field_name != name),
                    ("retyped", old_rule and old_rule.field_type != rule.field_type),
                    (
                        "newly_required",
                        rule.required and not (old_rule and old_rule.required),
                    ),
                ):
                    yield dataset, new_version, name, change, change != "added"
            for name in old_rules.keys() - retained_fields:
                yield dataset, new_version, name, "removed", True


def field_contract_inference(tables):
    deliveries = register(tables)
    registered_events = [
        row for row in filter_accepted(objects(tables)) if row.delivery_id in deliveries
    ]
    for partner_id, rows in group_by(
        registered_events, lambda row: deliveries[row.delivery_id].partner_id
    ).items():
        for name, raw_values in _group_values_by_field(_parse_raw_events(rows)).items():
            values = [value for value in raw_values if not f.is_missing(value)]
            field_type = _infer_type(values)
            allowed_values = None
            if field_type == "string" and len(values) >= 50:
                distinct_values = sorted({f.trim(value).lower() for value in values})
                allowed_values = distinct_values if len(distinct_values) <= 10 else None
            yield partner_id, name, field_type, len(values) == len(rows), len(
                values
            ), allowed_values


def _infer_type(values):
    types = set(map(f.type_of, values))
    if len(types) != 1:
        return "mixed" if types else "unknown"
    if types == {"string"} and all(f.as_instant(f.trim(value)) for value in values):
        return "timestamp"
    return types.pop().replace("number", "decimal")
