"""Tests for file delivery jobs on the local filesystem. All customer data is synthetic."""

import hashlib
import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from feedgate.plans.inbox import outbound
from feedgate.plans.inbox.content import FILE_KEY, check_encoding, find_row_errors
from feedgate.plans.inbox.curated import (
    CustomerLists,
    get_curated_table,
    load_curated,
    select_validated_files,
)
from feedgate.plans.inbox.decisions import validate_files
from feedgate.plans.inbox.file_schema import (
    CUSTOMER_FILES,
    FileSchema,
    load_field_rules,
)
from feedgate.plans.inbox.housekeeping import audit_stages, find_overdue_markers
from feedgate.plans.inbox.ingestion import ingest
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.inbox.recovery import ArchiveError, Replay, backfill, replay_files
from feedgate.plans.inbox.stages import stage_key
from feedgate.sources.inbox import FolderInbox
from feedgate.storage import objects
from feedgate.storage.releases import get_latest_release_path
from feedgate.storage.tables import Table
from tests.awkward import HEADER
from tests.model import inbox as model
from tests.support import (
    assert_rows,
    crash_before_commit,
    snapshot_files,
    read_json_lines,
    rows_of,
)

MARCH = "customers_20250331_batch001.csv"
APRIL = "customers_20250401_batch001.csv"
VALID_CSV = f"{HEADER}\r\nk1,A@b.example,,TRUE,2025-03-30T10:00:00+02:00\r\n".encode()
INVALID_CSV = f"{HEADER}\n,nowhere,DK,maybe,soon\n".encode()
MARCH_APRIL_REPLAY = Replay("r1", "audit", date(2025, 3, 1), date(2025, 4, 30))


def write_upload(inbox, upload_id, name, content, sidecars=(".sha256", ".complete")):
    upload_dir = Path(inbox, "partner_id=1", f"upload_id={upload_id}")
    upload_dir.mkdir(parents=True, exist_ok=True)
    (upload_dir / name).write_bytes(content)
    sidecar_contents = {
        ".sha256": f"{hashlib.sha256(content).hexdigest()}  {name}\n",
        ".complete": "",
    }
    for suffix in sidecars:
        (upload_dir / f"{name}{suffix}").write_text(sidecar_contents[suffix])
    return str(inbox)


def read_stored_files(root):
    partner_dir = Path(root, "partner_id=1")
    return {
        str(path.relative_to(partner_dir)): state[0]
        for path, state in snapshot_files(partner_dir).items()
    }


def ingest_and_get_statuses(spark, inbox, root):
    return dict(
        rows_of(ingest(spark, str(inbox), CUSTOMER_FILES, root), "upload_id", "status")
    )


def test_ingest_stages_files_exactly_once_after_crash(spark, tmp_path, out):
    inbox = write_upload(tmp_path / "in", 1, MARCH, VALID_CSV)
    write_upload(inbox, 2, MARCH, VALID_CSV)
    write_upload(inbox, 3, MARCH, INVALID_CSV)
    write_upload(inbox, 4, APRIL, b"unsigned", sidecars=[".complete"])
    write_upload(inbox, 5, APRIL, INVALID_CSV)
    write_upload(inbox, 6, "_latest.csv", VALID_CSV)
    write_upload(inbox, 7, APRIL, VALID_CSV, sidecars=[".sha256"])
    with crash_before_commit("decisions"):
        ingest_and_get_statuses(spark, inbox, out)

    expected = dict(
        enumerate(["validated", "duplicate", "conflict", *["quarantined"] * 3], start=1)
    )
    assert ingest_and_get_statuses(spark, inbox, out) == expected | {7: "deferred"}
    march_key = f"customers/2025/03/31/{MARCH}"
    april_key = f"customers/2025/04/01/{APRIL}"
    stored_files = read_stored_files(out)
    for key in (march_key, april_key):
        assert stored_files.pop(f"landing/{key}.sha256")
        assert stored_files.pop(f"landing/{key}.complete") == b""
    assert stored_files == {
        **{
            f"{stage}/{march_key}": VALID_CSV
            for stage in ("landing", "validated", "archived", "curated")
        },
        **{f"{stage}/{april_key}": INVALID_CSV for stage in ("landing", "quarantined")},
        f"quarantined/uploads/4/{APRIL}": b"unsigned",
        "quarantined/uploads/6/_latest.csv": VALID_CSV,
    }
    before = snapshot_files(out)
    assert ingest_and_get_statuses(spark, inbox, out) == expected | {7: "deferred"}
    assert snapshot_files(out) == before


def test_deferred_file_is_validated_once_complete_and_resend_is_duplicate(
    spark, tmp_path, out
):
    incomplete_inbox = write_upload(tmp_path / "a", 5, MARCH, VALID_CSV, [".sha256"])
    assert ingest_and_get_statuses(spark, incomplete_inbox, out) == {5: "deferred"}
    assert ingest_and_get_statuses(
        spark, write_upload(tmp_path / "a", 5, MARCH, VALID_CSV), out
    ) == {5: "validated"}
    assert ingest_and_get_statuses(
        spark, write_upload(tmp_path / "b", 2, MARCH, VALID_CSV), out
    ) == {2: "duplicate"}
    decisions = Ledger(spark, out).decisions.read().select("upload_id", "status")
    assert_rows(decisions, [(5, "deferred"), (5, "validated"), (2, "duplicate")])


def test_multi_block_file_is_validated_archived_and_replayed(
    spark, table, tmp_path, out
):
    content = VALID_CSV + b'k2,b@c.example,"two\nlines",true,2025-03-30\n' * 100_000
    assert len(content) > 4 * objects.BLOCK_BYTES
    write_upload(tmp_path / "in", 2, APRIL, content + b"k3,nowhere,,true,2025-03-30\n")
    inbox = write_upload(tmp_path / "in", 1, MARCH, content)
    assert ingest_and_get_statuses(spark, inbox, out) == {
        1: "validated",
        2: "quarantined",
    }

    assert read_stored_files(out)[f"archived/customers/2025/03/31/{MARCH}"] == content
    errors = Ledger(spark, out).evidence()
    assert_rows(errors.select("record_number", "error"), [(100_003, "invalid_email")])
    replayed = replay_files(
        out, CUSTOMER_FILES, table("field_rules").limit(0), MARCH_APRIL_REPLAY
    )
    assert_rows(replayed.select("checksum_verified", "record_count"), [(True, 100_001)])


def test_validation_is_independent_of_block_boundaries(
    spark, small_blocks, awkward, tmp_path
):
    def is_customer_file(name):
        return name.startswith("customers_")

    for row in filter(
        lambda row: is_customer_file(row.object_name), awkward.inbox_objects
    ):
        write_upload(tmp_path, row.upload_id, row.object_name, row.content, sidecars=())
    blocks = FolderInbox(spark, str(tmp_path)).read()
    digest = F.when(F.col("status") == "validated", F.col("calculated_sha256"))
    decision_columns = (*FILE_KEY, "status", "reason", digest, "error_count")
    for actual, reference_model in (
        (
            validate_files(blocks, CUSTOMER_FILES).select(*decision_columns),
            model.delivery_decisions,
        ),
        (
            find_row_errors(blocks, CUSTOMER_FILES).drop("expected", "actual"),
            model.delivery_row_errors,
        ),
        (check_encoding(blocks), model.delivery_encoding_check),
    ):
        assert_rows(
            actual,
            [row for row in reference_model(awkward) if is_customer_file(row[1])],
        )


def test_rerun_reads_only_new_and_changed_deliveries(spark, tmp_path, out, monkeypatch):
    inbox = write_upload(tmp_path / "in", 1, MARCH, VALID_CSV)
    write_upload(inbox, 2, APRIL, INVALID_CSV, sidecars=[".sha256"])
    ingest_and_get_statuses(spark, inbox, out)
    Path(inbox, "partner_id=1/upload_id=2", f"{APRIL}.complete").touch()
    write_upload(inbox, 3, MARCH, INVALID_CSV)

    read_spy = Mock(wraps=objects.read_objects)
    monkeypatch.setattr("feedgate.sources.inbox.read_objects", read_spy)
    assert ingest_and_get_statuses(spark, inbox, out) == {
        1: "validated",
        2: "quarantined",
        3: "conflict",
    }
    assert set(rows_of(read_spy.call_args.args[0], "upload_id")) == {(2,), (3,)}
    assert set(rows_of(Ledger(spark, out).errors.read(), "upload_id")) == {(2,)}


def test_copy_rejects_file_modified_after_validation(spark, tmp_path, out):
    inbox = FolderInbox(spark, write_upload(tmp_path / "in", 1, MARCH, VALID_CSV))
    original_blocks = inbox.read()
    write_upload(tmp_path / "in", 1, MARCH, INVALID_CSV)
    with pytest.raises(Exception, match="changed after it was checked"):
        inbox.copy(
            original_blocks,
            spark.createDataFrame([(1, MARCH, ["copy"])], [*FILE_KEY, "keys"]),
            out,
        )
    assert not Path(out, "copy").exists()


def test_stage_key_rejects_unknown_stage(spark):
    with pytest.raises(ValueError, match="unsupported stage: attic"):
        stage_key("attic", CUSTOMER_FILES)


@pytest.fixture
def archive(spark, tmp_path):
    """Return a stage root with one validated file each for March and April."""
    write_upload(tmp_path / "in", 1, MARCH, VALID_CSV)
    ingest_and_get_statuses(
        spark,
        write_upload(tmp_path / "in", 2, APRIL, VALID_CSV),
        str(tmp_path / "stages"),
    )
    return str(tmp_path / "stages")


def corrupt_archived_file(archive):
    Path(archive, "partner_id=1/archived/customers/2025/03/31", MARCH).write_bytes(
        VALID_CSV + b"\n"
    )


def test_audit_detects_modified_and_missing_files(spark, archive):
    corrupt_archived_file(archive)
    Path(archive, "partner_id=1/landing/customers/2025/04/01", APRIL).unlink()
    findings = audit_stages(spark, archive).where("state != 'intact'")
    assert_rows(
        findings, [(1, MARCH, "archived", "changed"), (2, APRIL, "landing", "missing")]
    )


def test_replay_applies_declared_rules_and_detects_checksum_mismatch(
    spark, archive, tmp_path
):
    schema_path = tmp_path / "schema.json"
    schema_definition = {
        "dataset": "customers",
        "filename_pattern": r"^customers_\d{8}_batch\d{3}\.csv$",
        "required_columns": HEADER.split(","),
        "columns": {"consent": {"type": "boolean", "allowed_values": ["true"]}},
    }
    schema_path.write_text(json.dumps(schema_definition))
    schema = FileSchema.load(spark, str(schema_path))
    rules = load_field_rules(spark, str(schema_path))
    corrupt_archived_file(archive)
    before = read_stored_files(archive)
    for _ in range(2):
        result = replay_files(archive, schema, rules, MARCH_APRIL_REPLAY)

    actual = result.select("object_name", "checksum_verified", "record_count", "result")
    assert_rows(actual, [(MARCH, False, 1, "rejected"), (APRIL, True, 1, "replayed")])
    assert (
        read_stored_files(archive) == before
        and Ledger(spark, archive).decisions.read().count() == 2
    )
    with pytest.raises(ValueError, match="used for another request"):
        replay_files(
            archive, schema, rules, replace(MARCH_APRIL_REPLAY, replay_reason="other")
        )


def test_backfill_requires_intact_archive_and_overwrites_only_requested_dates(
    spark, archive, tmp_path, out
):
    files = select_validated_files(FolderInbox(spark, str(tmp_path / "in")).read())
    for load_id in ("initial", "rerun"):
        load_curated(files, out, load_id)
    corrupt_archived_file(archive)
    with pytest.raises(ArchiveError, match=MARCH):
        backfill(spark, archive, out, MARCH_APRIL_REPLAY)
    for _ in range(2):
        backfill(
            spark, archive, out, replace(MARCH_APRIL_REPLAY, first_day=date(2025, 4, 1))
        )

    loads = get_curated_table(spark, out).read().select("object_name", "load_id")
    assert_rows(loads, [(MARCH, "initial"), (APRIL, "r1")])
    backfill_log = Ledger(spark, archive).backfills.read()
    columns = ("replay_reason", "records_after", "counts_match")
    assert rows_of(backfill_log, *columns) == [("audit", 1, True)]


def test_customer_list_merge_resumes_after_crash(spark, table, awkward, out):
    files = select_validated_files(table("inbox_objects"))
    customer_lists = CustomerLists(spark, out)
    customer_lists.merge(files.where("object_name >= 'customers_20250416'"))
    with crash_before_commit("merged_files"):
        customer_lists.merge(files)
    customer_lists.merge(files)
    assert_rows(customer_lists.read(), model.delivery_customer_upsert(awkward))
    assert customer_lists.merged_files.read().count() == files.count()


def test_overdue_marker_alerts_are_idempotent(spark, table, out):
    check_args = (
        CUSTOMER_FILES,
        timedelta(days=2),
        datetime(2025, 6, 1, tzinfo=UTC),
        out,
    )
    counts = {
        find_overdue_markers(table("inbox_objects"), *check_args).count()
        for _ in range(2)
    }
    assert counts == {Table(spark, out).read().count()} != {0}


def test_outbound_files_pass_inbound_validation(spark, tmp_path, out):
    timestamp = datetime(2025, 4, 1, 10, 0, 0, 999_999, UTC)
    customers = spark.createDataFrame(
        [(1, f"k{i}", 'a"b@c.example', "x,\ny", True, timestamp) for i in range(5)],
        ["partner_id", *HEADER.split(",")],
    )
    manifest = outbound.deliver(customers, out, date(2025, 6, 1), records_per_file=2)
    assert sorted(rows_of(manifest, "record_count")) == [(1,), (2,), (2,)]

    out = get_latest_release_path(spark, out)
    written_files = snapshot_files(f"{out}/partner_id=1") | snapshot_files(
        f"{out}/manifest"
    )
    markers = {
        path: state
        for path, state in written_files.items()
        if path.suffix == ".complete"
    }
    non_marker_mtimes = [
        written_files[path][1] for path in written_files.keys() - markers.keys()
    ]
    assert len(markers) == 3 and min(state[1] for state in markers.values()) >= max(
        non_marker_mtimes
    )
    for name, content in read_stored_files(out).items():
        inbox = write_upload(tmp_path / "in", 1, name, content, sidecars=())
    validated_files = select_validated_files(FolderInbox(spark, inbox).read())
    digests = {
        hashlib.sha256(content).hexdigest()
        for (content,) in rows_of(validated_files, "content")
    }
    assert digests == {entry["sha256"] for entry in read_json_lines(f"{out}/manifest")}
