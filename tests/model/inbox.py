"""Reference model for inbox file deliveries, processed sequentially in ready-time order."""

import hashlib
import re
from datetime import UTC, datetime, timedelta
from functools import cache
from types import SimpleNamespace

from tests.model import formats as f
from tests.model.profiles import get_field_rules, find_violation
from tests.support import NOT_NULL

HEADER = ["customer_id", "email", "country", "consent", "updated_at"]
CHECKED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def _decode_utf8(content):
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _parse_csv(content):
    """Return the well-formed records keyed by row number, and all validation errors."""
    if _decode_utf8(content) is None:
        return {}, [(1, "", "invalid_encoding")]
    header, *rows = f.csv_records(_decode_utf8(content)) or [None]
    if header != HEADER:
        return {}, [(1, "", "invalid_columns")]
    records, errors = {}, []
    for row_number, fields in enumerate(rows, start=2):
        if fields is None or len(fields) != len(HEADER):
            errors.append((row_number, "", "malformed_row"))
            continue
        customer_id, email, _, consent, updated_at = records[row_number] = [
            f.trim(field) for field in fields
        ]
        errors += f.get_failed_codes(
            ((row_number, "customer_id", "required_value_missing"), not customer_id),
            ((row_number, "email", "invalid_email"), not f.has_inner_at_sign(email)),
            (
                (row_number, "consent", "invalid_boolean"),
                consent.lower() not in ("true", "false"),
            ),
            (
                (row_number, "updated_at", "invalid_timestamp"),
                not f.as_instant(updated_at),
            ),
        )
    return records, errors


def _parse_checksum(checksum_file):
    text = f.trim(_decode_utf8(checksum_file.content)) if checksum_file else ""
    digest = re.split(f"[{f.WHITESPACE_CHARS}]", text)[0].lower()
    return digest if re.fullmatch("[0-9a-f]{64}", digest) else None


def _validate_file(row, checksum_file, marker):
    file = SimpleNamespace(
        **vars(row), key=(row.upload_id, row.object_name), marker=marker
    )
    file.is_well_named = bool(
        re.fullmatch(r"customers_\d{8}_batch\d{3}\.csv", row.object_name, re.A)
    )
    file.declared, file.digest = (
        _parse_checksum(checksum_file),
        hashlib.sha256(row.content).hexdigest(),
    )
    file.records, file.errors = _parse_csv(row.content)
    file.ready_at = (
        marker
        and checksum_file
        and max(obj.arrived_at for obj in (row, checksum_file, marker))
    )
    file.depth, file.own_reason = f.get_failed_codes(
        ((1, "invalid_filename"), not file.is_well_named),
        ((2, "delivery_not_complete"), not marker),
        ((3, "checksum_file_missing"), not checksum_file),
        ((3, "invalid_checksum_file"), not file.declared),
        ((5, "checksum_mismatch"), file.declared != file.digest),
        ((6, "schema_validation_failed"), file.errors),
        ((6, "all_checks_passed"), True),
    )[0]
    status_by_reason = {
        "all_checks_passed": "validated",
        "delivery_not_complete": "deferred",
    }
    file.status = file.own_status = status_by_reason.get(file.own_reason, "quarantined")
    file.reason, file.first = file.own_reason, None
    return file


@cache
def files(tables):
    objects_by_key = {
        (row.upload_id, row.object_name): row for row in tables.inbox_objects
    }
    checked_files = [
        _validate_file(
            row,
            *(
                objects_by_key.get((upload_id, name + suffix))
                for suffix in (".sha256", ".complete")
            ),
        )
        for (upload_id, name), row in objects_by_key.items()
        if not name.endswith((".sha256", ".complete"))
    ]
    first_uploads = {}
    received_files = [file for file in checked_files if file.depth > 3]
    for file in sorted(
        received_files, key=lambda file: (file.ready_at, file.upload_id)
    ):
        file.first = first_uploads.setdefault((file.partner_id, file.object_name), file)
        if file.first is not file:
            file.status = (
                "duplicate" if file.declared == file.first.declared else "conflict"
            )
            file.reason, file.depth = None, 4
    return checked_files


def _get_validated_files(tables):
    return [file for file in files(tables) if file.status == "validated"]


def _get_file_date(file, separator):
    return separator.join(
        file.object_name[start:end] for start, end in ((10, 14), (14, 16), (16, 18))
    )


def delivery_row_errors(tables):
    return [(*file.key, *error) for file in files(tables) for error in file.errors]


def delivery_decisions(tables):
    for file in files(tables):
        digest = file.digest if file.own_status == "validated" else None
        error_count = (
            len(file.errors) if file.own_reason == "schema_validation_failed" else 0
        )
        yield *file.key, file.own_status, file.own_reason, digest, error_count


def delivery_stream_intake(tables):
    for file in files(tables):
        if file.ready_at:
            wait_seconds = f.to_seconds(file.ready_at - file.arrived_at)
            yield *file.key, file.ready_at, wait_seconds, file.own_status, file.own_reason


def delivery_classification(tables):
    for file in files(tables):
        if file.first:
            classification = "new" if file.first is file else file.status
            yield *file.key, file.partner_id, file.ready_at, classification, file.first.upload_id


def delivery_ingestion(tables):
    for file in files(tables):
        is_validated = file.status == "validated"
        stages = (
            ("landing", file.first is file),
            (
                file.status,
                file.is_well_named and file.status in ("validated", "quarantined"),
            ),
            ("archived", is_validated),
            ("curated", is_validated),
        )
        key_suffix = f"customers/{_get_file_date(file, '/')}/{file.object_name}"
        object_keys = (
            f"{stage}/{key_suffix}" if is_reached else None
            for stage, is_reached in stages
        )
        yield *file.key, file.partner_id, file.status, file.reason, *object_keys


def delivery_audit_ledger(tables):
    checks = ["filename", "marker", "checksum_file", "resend", "checksum", "content"]
    for file in files(tables):
        metadata = (
            file.partner_id,
            file.arrived_at,
            len(file.content),
            file.declared,
            file.digest,
        )
        is_archived = file.status == "validated"
        yield *file.key, *metadata, checks[
            : file.depth
        ], file.status, is_archived, NOT_NULL


def delivery_curated_customers(tables):
    for file in _get_validated_files(tables):
        for row_number, (
            customer_id,
            email,
            country,
            consent,
            updated_at,
        ) in file.records.items():
            lineage = (
                file.partner_id,
                file.object_name,
                row_number,
                f.as_date(_get_file_date(file, "-")),
            )
            values = (
                email.lower(),
                country or None,
                consent.lower() == "true",
                f.as_instant(updated_at),
            )
            yield *lineage, customer_id, *values


def delivery_customer_upsert(tables):
    for rows in f.group_by(
        delivery_curated_customers(tables), lambda r: (r[0], r[4])
    ).values():
        partner_id, file_name, _, _, *values = max(
            rows, key=lambda row: (row[8], row[1], row[2])
        )
        yield partner_id, *values, file_name


def delivery_backfill(tables):
    for file_date, rows in f.group_by(
        delivery_curated_customers(tables), lambda row: row[3]
    ).items():
        load_id = "backfill-1" if str(file_date).startswith("2025-04") else "initial"
        yield file_date, len({row[:2] for row in rows}), len(rows), load_id


def outbound_delivery(tables):
    def quote_csv_field(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    for partner_id, rows in f.group_by(
        delivery_customer_upsert(tables), lambda row: row[0]
    ).items():
        records = [
            [
                customer_id,
                email,
                country or "",
                str(consent).lower(),
                updated_at.isoformat()[:19] + "Z",
            ]
            for _, customer_id, email, country, consent, updated_at, _ in sorted(rows)
        ]
        for offset in range(0, len(records), 500):
            batch = records[offset : offset + 500]
            content = "".join(
                ",".join(map(quote_csv_field, row)) + "\n" for row in [HEADER, *batch]
            ).encode()
            file_name = f"customers_20250601_batch{offset // 500 + 1:03d}.csv"
            yield partner_id, file_name, len(batch), len(content), hashlib.sha256(
                content
            ).hexdigest()


def _find_contract_violations(file, rules):
    for row_number, values in file.records.items():
        for name, text in zip(HEADER, values, strict=True):
            type_checks = {
                "email": f.has_inner_at_sign(text),
                "boolean": text.lower() in ("true", "false"),
                "timestamp": f.as_instant(text),
                "decimal": f.as_number(text) is not None,
            }
            if name in rules and (
                reason := find_violation(rules[name], not text, type_checks, text)
            ):
                yield *file.key, row_number, name, reason


def delivery_contract_check(tables):
    rules = get_field_rules(tables, "inbox", 1)
    return [
        row for file in files(tables) for row in _find_contract_violations(file, rules)
    ]


def delivery_replay(tables):
    rules = get_field_rules(tables, "inbox", 1)
    for file in _get_validated_files(tables):
        if "20250301" <= _get_file_date(file, "") <= "20250415":
            violation_count = len(list(_find_contract_violations(file, rules)))
            request = (file.partner_id, file.object_name, "replay-1", "rules tightened")
            yield *request, True, len(file.records), violation_count, (
                "rejected" if violation_count else "replayed"
            )


def delivery_retention(tables):
    for file in files(tables):
        is_validated = file.status == "validated"
        retention_days = (
            {"validated": 30, "archived": 365, "curated": 365} if is_validated else {}
        )
        if file.status == "quarantined":
            retention_days["quarantined"] = 60
        if file.first is file:
            retention_days["landing"] = 7 if is_validated else None
        for stage, days in retention_days.items():
            expires_at = days and file.arrived_at + timedelta(days=days)
            yield *file.key, stage, len(file.content), expires_at, bool(
                expires_at
            ) and expires_at <= CHECKED_AT


def delivery_stage_audit(tables):
    return [(*row[:3], "intact") for row in delivery_retention(tables)]


def delivery_overdue_markers(tables):
    for file in files(tables):
        has_marker = file.marker and file.marker.arrived_at <= CHECKED_AT
        delay = (file.marker.arrived_at if has_marker else CHECKED_AT) - file.arrived_at
        if file.is_well_named and delay > timedelta(hours=1):
            yield *file.key, file.partner_id, (
                "late" if has_marker else "missing"
            ), f.to_seconds(delay)


def delivery_encoding_check(tables):
    for file in files(tables):
        lines = file.content.removesuffix(b"\n").split(b"\n") if file.content else []
        invalid_lines = [
            number
            for number, line in enumerate(lines, start=1)
            if _decode_utf8(line) is None
        ]
        has_bom = file.content.startswith(b"\xef\xbb\xbf")
        yield *file.key, len(lines), len(invalid_lines), min(
            invalid_lines, default=None
        ), not invalid_lines, has_bom


def delivery_failure_evidence(tables):
    for file in files(tables):
        if file.reason == "schema_validation_failed":
            for row_number, field, error in file.errors:
                headers = None, None
                if error == "invalid_columns":
                    headers = (
                        HEADER,
                        next(iter(f.csv_records(_decode_utf8(file.content))), None)
                        or [],
                    )
                yield *file.key, row_number, field, file.partner_id, file.reason, error, *headers
        elif file.status in ("quarantined", "conflict"):
            reason = file.reason or "conflict"
            digests = (None, None)
            if reason == "checksum_mismatch":
                digests = [file.declared], [file.digest]
            elif reason == "conflict":
                digests = [file.first.declared], [file.declared]
            yield *file.key, 0, "", file.partner_id, reason, reason, *digests


def parse_raw_csv_rows(content):
    """Yield a file status row, then, if readable, the data rows mapped by the file's header."""
    records = f.csv_records(_decode_utf8(content) or "")
    columns = records[0] if records else None
    file_status = f.get_failed_codes(
        ("invalid_encoding", _decode_utf8(content) is None),
        ("broken_quoting", None in records),
        ("no_header", not records),
        ("repeated_column", columns and len(set(columns)) < len(columns)),
        ("readable", True),
    )[0]
    yield 1, file_status, *[None] * 7
    for row_number, values in enumerate(
        records[1:] if file_status == "readable" else [], start=2
    ):
        field_count_diff = len(values) - len(columns)
        row_status = (
            "long"
            if field_count_diff > 0
            else "short" if field_count_diff else "complete"
        )
        fields = list(zip([*columns, *[""] * len(values)], values, strict=False))
        extra_fields = [field for field in fields if field[0] not in HEADER]
        schema_values = map(dict(fields).get, HEADER)
        yield row_number, row_status, *schema_values, [
            name for name, _ in extra_fields
        ], [value for _, value in extra_fields]


def raw_csv_load(tables):
    return [
        (*file.key, *row)
        for file in files(tables)
        for row in parse_raw_csv_rows(file.content)
    ]
