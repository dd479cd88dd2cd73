"""Validation results, summaries and operational metrics for partner deliveries."""

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.model.formats import round_to_cents, group_by, percent, to_seconds, total
from tests.model.verdicts import (
    filter_accepted,
    customers,
    events,
    get_all_records,
    position,
    filter_rejected,
)
from tests.support import NOT_NULL, Satisfies, approx_count


def group_by_delivery(tables):
    for delivery_id, rows in group_by(
        get_all_records(tables), lambda row: row.delivery_id
    ).items():
        datasets = group_by(rows, lambda row: row.dataset)
        yield delivery_id, datasets["customers"], datasets["events"]


def count_with_code(rows, *substrings):
    return sum(
        any(part in code for code in row.codes for part in substrings) for row in rows
    )


def partner_customer_validation(tables):
    for row in customers(tables):
        yield *position(row), row.key, row.values[
            "email"
        ] or None, row.codes, not row.codes


def partner_event_validation(tables):
    for row in events(tables):
        yield *position(row), row.key, row.customer, row.codes, not row.codes


def partner_evaluation(tables):
    for delivery_id, customer_rows, event_rows in group_by_delivery(tables):
        events_with_customer = [event for event in event_rows if event.customer]
        matched_ids = [
            event.customer for event in events_with_customer if event.is_known
        ]
        yield (
            delivery_id,
            *map(
                len,
                (
                    customer_rows,
                    filter_accepted(customer_rows),
                    filter_rejected(customer_rows),
                    event_rows,
                ),
            ),
            sum(event.values is not None for event in event_rows),
            *map(
                len,
                (
                    filter_accepted(event_rows),
                    filter_rejected(event_rows),
                    set(matched_ids),
                ),
            ),
            percent(len(set(matched_ids)), len(filter_accepted(customer_rows))),
            percent(len(matched_ids), len(events_with_customer)),
            True,
            _get_recommendation(customer_rows, event_rows),
        )


def _get_recommendation(customer_rows, event_rows):
    if filter_accepted(customer_rows) and filter_accepted(event_rows):
        return (
            "proceed_with_conditions"
            if filter_rejected(customer_rows + event_rows)
            else "proceed"
        )
    return "stop"


def partner_quality_checks(tables):
    for report in (
        customer_country_summary,
        event_type_summary,
        customer_activity_summary,
        rejection_reason_summary,
        record_reconciliation,
    ):
        row_counts = Counter(row[0] for row in report(tables))
        for delivery_id, _, _ in group_by_delivery(tables):
            yield delivery_id, report.__name__, row_counts[delivery_id], True


def customer_country_summary(tables):
    accepted_customers = filter_accepted(customers(tables))
    for key, rows in group_by(
        accepted_customers, lambda r: (r.delivery_id, r.values["country_code"])
    ).items():
        total_value = sum(row.money for row in rows)
        yield *key, len(rows), round_to_cents(total_value / len(rows)), round_to_cents(
            total_value
        )


def event_type_summary(tables):
    for key, rows in group_by(
        filter_accepted(events(tables)), lambda r: (r.delivery_id, r.kind)
    ).items():
        yield *key, len(rows), len({r.customer for r in rows}), total(
            (r.money for r in rows), 0
        )


def customer_activity_summary(tables):
    events_by_customer = group_by(
        filter_accepted(events(tables)), lambda row: (row.delivery_id, row.customer)
    )
    for row in filter_accepted(customers(tables)):
        customer_events = events_by_customer[row.delivery_id, row.key]
        amounts = [event.money for event in customer_events if event.kind == "purchase"]
        country = row.values["country_code"]
        yield row.delivery_id, row.key, country, len(customer_events), len(
            amounts
        ), total(amounts, 0)


def rejection_reason_summary(tables):
    reason_counts = Counter(
        (r.delivery_id, r.dataset, code)
        for r in get_all_records(tables)
        for code in r.codes
    )
    return [(*key, count) for key, count in reason_counts.items()]


def record_reconciliation(tables):
    for delivery_id, customer_rows, event_rows in group_by_delivery(tables):
        for dataset, rows in (("customers", customer_rows), ("events", event_rows)):
            yield delivery_id, dataset, *map(
                len, (rows, filter_accepted(rows), filter_rejected(rows), rows)
            ), True


def rejection_categories(tables):
    categories = {
        "MISSING_REQUIRED_FIELD": ["MISSING_"],
        "DUPLICATE_RECORD": ["DUPLICATE_"],
        "UNKNOWN_ENUM_VALUE": ["COUNTRY", "STATUS", "CONSENT", "EVENT_TYPE", "SOURCE"],
        "INVALID_FORMAT": ["INVALID_", "MALFORMED"],
        "SCHEMA_MISMATCH": ["NOT_AN_OBJECT"],
        "OTHER": [""],
    }
    rules = {
        "C001": ["MISSING_CUSTOMER"],
        "C002": ["DUPLICATE_CUSTOMER"],
        "C003": ["EMAIL"],
        "C004": ["SIGNUP"],
        "C005": ["NEGATIVE_LIFETIME"],
        "E001": ["MALFORMED"],
        "E002": ["EVENT_ID"],
        "E003": ["EVENT_CUSTOMER", "ORPHAN"],
        "E004": ["EVENT_TIMESTAMP"],
        "E005": ["AMOUNT"],
        "none": [""],
    }

    def classify_code(mapping, code):
        return next(
            name
            for name, parts in mapping.items()
            if any(part in code for part in parts)
        )

    violations = {
        (
            row.dataset,
            classify_code(categories, code),
            classify_code(rules, code),
            *position(row),
        )
        for row in get_all_records(tables)
        for code in row.codes
    }
    for key, rows in group_by(violations, lambda violation: violation[:3]).items():
        yield *key, len(rows), len({violation[3] for violation in rows})


def partner_segment_coverage(tables):
    partner_by_delivery = {
        row.delivery_id: row.partner_id for row in tables.partner_deliveries
    }
    referenced_keys = {
        (partner_by_delivery.get(row.delivery_id), row.customer)
        for row in events(tables)
    }
    country_by_customer = {
        (partner_by_delivery[row.delivery_id], row.key): row.values["country_code"]
        for row in filter_accepted(customers(tables))
        if row.delivery_id in partner_by_delivery
    }
    for segment, customer_keys in group_by(
        country_by_customer, lambda key: (key[0], country_by_customer[key])
    ).items():
        active_count = len(referenced_keys.intersection(customer_keys))
        yield *segment, len(customer_keys), active_count, percent(
            active_count, len(customer_keys)
        )


def acceptance_thresholds(tables):
    for delivery_id, customer_rows, event_rows in group_by_delivery(tables):
        rows = customer_rows + event_rows
        for metric, count in (
            (
                "missing_key",
                count_with_code(rows, "MISSING_CUSTOMER_ID", "MISSING_EVENT_ID"),
            ),
            ("duplicate_key", count_with_code(rows, "DUPLICATE")),
            ("malformed", count_with_code(rows, "MALFORMED", "NOT_AN_OBJECT")),
            ("invalid_timestamp", count_with_code(rows, "TIMESTAMP")),
            ("reconciliation_difference", 0),
        ):
            yield delivery_id, metric, count, len(rows), percent(
                count, len(rows)
            ), count == 0
        denominator = sum(bool(r.customer) for r in event_rows)
        count = sum(r.is_known for r in event_rows)
        passed = denominator > 0 and count * 1000 >= denominator * 999
        yield delivery_id, "customer_match", count, denominator, percent(
            count, denominator
        ), passed


def partner_run_metrics(tables):
    arrival_times = {
        row.delivery_id: row.arrived_at for row in tables.partner_deliveries
    }
    for delivery_id, customer_rows, event_rows in group_by_delivery(tables):
        rows = customer_rows + event_rows
        arrived_at = arrival_times.get(delivery_id)
        max_event_time = max(
            (event.instant for event in filter_accepted(event_rows)), default=None
        )
        yield (
            delivery_id,
            *map(len, (rows, filter_accepted(rows), filter_rejected(rows))),
            percent(count_with_code(rows, "DUPLICATE"), len(rows)),
            percent(
                count_with_code(rows, "MISSING_CUSTOMER_ID", "MISSING_EVENT_ID"),
                len(rows),
            ),
            (
                to_seconds(arrived_at - max_event_time)
                if arrived_at and max_event_time
                else None
            ),
            NOT_NULL,
            NOT_NULL,
        )


def delivery_freshness(tables):
    now = datetime(2025, 5, 20, tzinfo=UTC)
    for row in tables.partner_deliveries:
        has_arrived = row.arrived_at is not None and row.arrived_at <= now
        delay = (row.arrived_at if has_arrived else now) - row.due_at
        is_overdue = delay > timedelta(0)
        status = (("pending", "missing"), ("on_time", "late"))[has_arrived][is_overdue]
        yield row.delivery_id, row.partner_id, status, max(
            to_seconds(delay), 0
        ), is_overdue


def partner_scorecard(tables):
    evaluated = {
        key: (customer_rows, event_rows)
        for key, customer_rows, event_rows in group_by_delivery(tables)
    }
    for partner_id, deliveries in group_by(
        tables.partner_deliveries, lambda row: row.partner_id
    ).items():
        partner_datasets = [
            evaluated[key]
            for key in sorted(row.delivery_id for row in deliveries)
            if key in evaluated
        ]
        recommendations = [
            _get_recommendation(*datasets) for datasets in partner_datasets
        ]
        rows = [
            row
            for customer_rows, event_rows in partner_datasets
            for row in customer_rows + event_rows
        ]
        reason_counts = Counter(code for row in rows for code in row.codes)
        yield (
            partner_id,
            len(deliveries),
            sum(row.arrived_at is None for row in deliveries),
            sum(
                row.arrived_at is not None and row.arrived_at > row.due_at
                for row in deliveries
            ),
            *map(recommendations.count, ("proceed", "proceed_with_conditions", "stop")),
            len(rows),
            len(filter_rejected(rows)),
            percent(len(filter_rejected(rows)), len(rows)),
            max(sorted(reason_counts), key=reason_counts.get, default=None),
            recommendations[-1] if recommendations else None,
        )


def approx_active_customers(tables):
    events_by_day = group_by(
        filter_accepted(events(tables)), lambda row: row.instant.date()
    )
    for day, rows in events_by_day.items():
        weekly_active = {
            row.customer
            for other in events_by_day
            if 0 <= (day - other).days < 7
            for row in events_by_day[other]
        }
        yield day, len(rows), approx_count(
            len({row.customer for row in rows})
        ), approx_count(len(weekly_active))


def customer_identity_clusters(tables):
    edges = {
        (row.key, row.values["email"]) for row in filter_accepted(customers(tables))
    }
    by_customer = group_by(edges, lambda edge: edge[0])
    by_email = group_by(edges, lambda edge: edge[1])
    unvisited = set(by_customer)
    while unvisited:
        cluster = [unvisited.pop()]
        for customer_id in cluster:
            neighbours = {
                other
                for _, email in by_customer[customer_id]
                for other, _ in by_email.pop(email, [])
            }
            cluster.extend(neighbours & unvisited)
            unvisited -= neighbours
        cluster_id = min(cluster)
        for customer_id in cluster:
            email_count = len(by_customer[customer_id])
            yield customer_id, cluster_id, len(cluster), email_count, len(
                cluster
            ) == email_count == 1


def partner_event_stream_gate(tables):
    first_by_id = {}
    for row in events(tables):
        first_by_id.setdefault(row.key, row)
    for delivery_id, rows in group_by(
        events(tables), lambda row: row.delivery_id
    ).items():
        duplicate_of = [
            first_by_id[row.key]
            for row in rows
            if row.key and first_by_id[row.key] is not row
        ]
        accepted_count = sum(
            first_by_id[row.key] is row for row in filter_accepted(rows)
        )
        cross_delivery_count = sum(
            original.delivery_id != delivery_id for original in duplicate_of
        )
        yield delivery_id, len(rows), accepted_count, len(rows) - accepted_count, len(
            duplicate_of
        ), cross_delivery_count


def delivery_volume_baseline(tables):
    """Yield the expected baseline rows. Prediction accuracy is tested separately."""
    line_counts = Counter(row.delivery_id for row in tables.partner_events)
    prediction = Satisfies(
        lambda line_count: 0 <= line_count < float("inf"), "a finite size"
    )
    for row in tables.partner_deliveries:
        if row.arrived_at and row.due_at >= datetime(2025, 5, 1, tzinfo=UTC):
            yield row.delivery_id, row.partner_id, line_counts[
                row.delivery_id
            ], prediction, NOT_NULL
