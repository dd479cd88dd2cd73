"""Reference model for the orders data lake and warehouse."""

from collections import Counter
from datetime import UTC, datetime, time, timedelta
from functools import cache
from types import SimpleNamespace

from tests.model import formats as f
from tests.model.changes import cdc_customer_history
from tests.model.formats import group_by, total
from tests.support import NOT_NULL, Satisfies


@cache
def records(tables):
    parsed_records, first_by_order_id = [], {}
    for raw in sorted(
        tables.order_feed, key=lambda row: (row.source_file, row.line_number)
    ):
        date_text = f.trim(raw.order_date)
        amount_text = f.trim(raw.amount)
        order_date = f.as_date(date_text)
        amount = f.round_to_cents(f.as_number(amount_text), digits=18)
        email = raw.email and f.trim(raw.email).lower()
        parse_errors = f.get_failed_codes(
            ("INVALID_ORDER_DATE", date_text and not order_date),
            ("INVALID_AMOUNT", amount_text and amount is None),
        )
        parsed_records.append(
            SimpleNamespace(
                raw=raw,
                day=order_date,
                amount=amount,
                row=(raw.order_id, raw.customer_id, email, order_date, amount),
                unreadable=parse_errors,
                is_repeat=first_by_order_id.setdefault(raw.order_id, raw) is not raw,
            )
        )
    return parsed_records


def _get_deduplicated_records(tables):
    return [record for record in records(tables) if not record.is_repeat]


def _sum_amounts(rows, default=None):
    return total((row.amount for row in rows), default)


def _deduplicate_by_order_id(rows):
    return [group[0] for group in group_by(rows, lambda row: row.raw.order_id).values()]


def orders_lake_load(tables):
    return [record.row for record in _get_deduplicated_records(tables)]


def orders_lake_strict_load(tables):
    for source_file, rows in group_by(
        records(tables), lambda row: row.raw.source_file
    ).items():
        if invalid_lines := [row.raw.line_number for row in rows if row.unreadable]:
            yield source_file, "failed", len(rows), invalid_lines[0], 0, 0
        else:
            deduped_rows = _deduplicate_by_order_id(rows)
            yield source_file, "loaded", len(rows), None, len(
                deduped_rows
            ), _sum_amounts(deduped_rows, 0)


def orders_quarantine(tables):
    for record in records(tables):
        if codes := ["DUPLICATE_ORDER_ID"] * record.is_repeat + record.unreadable:
            raw = record.raw
            yield raw.source_file, raw.line_number, codes, raw.order_id, raw.order_date, raw.amount


def orders_duplicate_resolution(tables):
    scoped_records = [
        (scope, scope_value, row)
        for row in records(tables)
        if row.raw.order_id is not None
        for scope, scope_value in (
            ("file", row.raw.source_file),
            ("day", row.day or ""),
            ("global", ""),
        )
    ]
    for key, group in group_by(
        scoped_records, lambda entry: (entry[0], str(entry[1]), entry[2].raw.order_id)
    ).items():
        if len(group) > 1:
            first = group[0][2].raw
            versions = {entry[2].row for entry in group}
            yield *key, len(group), first.source_file, first.line_number, len(
                versions
            ) > 1


def orders_financial_reconciliation(tables):
    for order_date, rows in group_by(records(tables), lambda row: row.day).items():
        by_duplicate_flag = group_by(rows, lambda row: row.is_repeat)
        control_totals = (
            metric
            for group in (rows, by_duplicate_flag[True], by_duplicate_flag[False])
            for metric in (len(group), _sum_amounts(group, 0))
        )
        yield order_date, *control_totals, len(by_duplicate_flag[False]), 0, True


def lake_daily_revenue(tables):
    for order_date, rows in group_by(
        _get_deduplicated_records(tables), lambda row: row.day
    ).items():
        if str(order_date).startswith("2025-04"):
            yield order_date, len(rows), len(
                {row.raw.customer_id for row in rows} - {None}
            ), _sum_amounts(rows)


def lake_incremental_merge(tables):
    target_table, upsert_counts = {}, Counter()
    for source_file, rows in group_by(
        records(tables), lambda row: row.raw.source_file
    ).items():
        for record in _deduplicate_by_order_id(rows):
            upsert_counts[record.raw.order_id] += 1
            target_table[record.raw.order_id] = (
                *record.row,
                source_file,
                upsert_counts[record.raw.order_id],
            )
    return [row for order_id, row in target_table.items() if order_id is not None]


def lake_compaction(tables):
    file_count_matcher = Satisfies(lambda count: count in (1, 2), "one or two files")
    for month, rows in group_by(
        _get_deduplicated_records(tables), lambda row: str(row.day or "unknown")[:7]
    ).items():
        customer_ids = {row.raw.customer_id for row in rows} - {None}
        id_range = (
            (min(customer_ids), max(customer_ids)) if customer_ids else (None, None)
        )
        yield month, len(rows), _sum_amounts(rows), *id_range, file_count_matcher


def lake_format_conversion(tables):
    rows = _get_deduplicated_records(tables)
    null_count = sum(record.row.count(None) for record in rows)
    for file_format in ("csv", "json", "orc", "parquet"):
        yield file_format, len(rows), null_count, _sum_amounts(rows, 0), 0, NOT_NULL


def _parse_export_line(line):
    rows = f.csv_records(line)
    if len(rows) != 1 or len(rows[0] or ()) != 4:
        return None
    order_id, customer_id, date_text, amount_text = rows[0]
    order_date = f.as_date(date_text)
    amount = f.round_to_cents(f.as_number(amount_text), digits=18)
    is_too_long = max(len(order_id.encode()), len(customer_id.encode())) > 50
    if (
        is_too_long
        or (date_text and not order_date)
        or (amount_text and amount is None)
    ):
        return None
    return order_id or None, customer_id or None, order_date, amount


def warehouse_order_load(tables):
    for lines in group_by(tables.warehouse_lines, lambda row: row.source_file).values():
        rows = [
            _parse_export_line(row.line)
            for row in lines
            if row.line_number != 1 and row.line
        ]
        if all(rows):
            yield from rows


def warehouse_customer_revenue(tables):
    for customer_id, rows in group_by(
        warehouse_order_load(tables), lambda row: row[1]
    ).items():
        yield customer_id, total(row[3] for row in rows), len(rows)


def warehouse_data_tests(tables):
    for relation, column, rows in (
        ("customer_revenue", "customer_id", warehouse_customer_revenue(tables)),
        ("raw_orders", "order_id", warehouse_order_load(tables)),
    ):
        key_counts = Counter(row[0] for row in rows)
        null_count = key_counts.pop(None, 0)
        duplicate_key_count = sum(count > 1 for count in key_counts.values())
        yield relation, column, "not_null", null_count, not null_count
        yield relation, column, "unique", duplicate_key_count, not duplicate_key_count


def warehouse_star_schema(tables):
    history = group_by(cdc_customer_history(tables), lambda row: row[0])
    for order_id, customer_id, order_date, amount in warehouse_order_load(tables):
        effective_version = (0, None)
        for _, version, email, valid_from, valid_to, _ in (
            history[customer_id] if order_date else ()
        ):
            end_of_day = datetime.combine(order_date, time.min, UTC) + timedelta(days=1)
            if valid_from < end_of_day and (valid_to is None or valid_to >= end_of_day):
                effective_version = (version, email)
        yield order_id, customer_id, order_date and int(
            str(order_date).replace("-", "")
        ), *effective_version, amount
