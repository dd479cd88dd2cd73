"""End-to-end tests of a manually verified delivery, from partner files to exported reports.

All customer and event data is synthetic.
"""

import json
from operator import itemgetter
from pathlib import Path

import pytest

from feedgate import cli
from feedgate.plans.partner.evaluation import evaluate_deliveries
from feedgate.sources.landed import CUSTOMER_FIELDS
from feedgate.storage.releases import get_latest_release_path
from tests.model.profiles import event_member_profile
from tests.support import read_json_lines

NOON = "2025-04-01T12:00:00Z"


def customer(customer_id, country="DK", value="1", **overrides):
    defaults = (
        customer_id,
        "a@b.example",
        "Ann",
        "Ek",
        country,
        NOON,
        "active",
        "true",
        value,
    )
    return ",".join(
        (dict(zip(CUSTOMER_FIELDS, defaults, strict=True)) | overrides).values()
    )


def make_event_json(event_id, customer_id, event_type="page_view", **overrides):
    base_fields = {
        "event_id": event_id,
        "customer_id": customer_id,
        "event_type": event_type,
    }
    return json.dumps(
        base_fields
        | {"event_timestamp": NOON, "amount": None, "source": "web"}
        | overrides
    )


CUSTOMERS = [
    (customer("a", "DK", "125.50", email="Ann@B.Example"), []),
    (customer("b", "SE", "88"), []),
    (customer("c", "NO", "0.00", status="INACTIVE"), []),
    (customer("d", "DE", "240.75", email='" d@b.example "'), []),
    (customer("e", email="nowhere"), ["INVALID_EMAIL"]),
    (customer("f", signup_timestamp="soon"), ["INVALID_SIGNUP_TIMESTAMP"]),
    (customer("g", "XX", status="pending"), ["INVALID_COUNTRY_CODE", "INVALID_STATUS"]),
    (customer("h", marketing_consent="maybe"), ["INVALID_MARKETING_CONSENT"]),
    (customer("i", email=""), ["INVALID_EMAIL"]),
    (customer(""), ["MISSING_CUSTOMER_ID"]),
    (customer("b"), ["DUPLICATE_CUSTOMER_ID"]),
    (customer("j", value="-5.00"), ["NEGATIVE_LIFETIME_VALUE"]),
]
ORPHAN = "ORPHAN_CUSTOMER_ID"
EVENTS = [
    (make_event_json("1", " a ", " Page_View", extra={"kept": [1]}), []),
    (make_event_json("2", "a", "purchase", amount=49.95), []),
    (make_event_json("3", "b", "email_open"), []),
    (make_event_json("4", "c", "purchase", amount=0), []),
    (make_event_json("5", "x"), [ORPHAN]),
    (make_event_json("2", "a"), ["DUPLICATE_EVENT_ID"]),
    (make_event_json(None, "b"), ["MISSING_EVENT_ID"]),
    (make_event_json("8", "d", event_timestamp="noon"), ["INVALID_EVENT_TIMESTAMP"]),
    (
        make_event_json("9", "e", "call", source="app"),
        [ORPHAN, "INVALID_EVENT_TYPE", "INVALID_EVENT_SOURCE"],
    ),
    (
        make_event_json("10", "f", "purchase", amount="free"),
        [ORPHAN, "INVALID_PURCHASE_AMOUNT"],
    ),
    (make_event_json("11", ""), ["MISSING_EVENT_CUSTOMER_ID"]),
    (make_event_json("12", "d", "email_click"), []),
    (make_event_json("13", "a")[:-1], ["MALFORMED_JSON"]),
]


@pytest.fixture
def files(tmp_path):
    customers_path = tmp_path / "customers.csv"
    events_path = tmp_path / "events.jsonl"
    customers_path.write_text(
        "\n".join([",".join(CUSTOMER_FIELDS), *(line for line, _ in CUSTOMERS)])
    )
    events_path.write_text("".join(f"{line}\n" for line, _ in EVENTS))
    return str(customers_path), str(events_path)


def read_column_profiles(release_path, dataset):
    profiles = read_json_lines(f"{release_path}/report/profiles")
    return {row["column_name"]: row for row in profiles if row["dataset"] == dataset}


def test_evaluation_writes_all_records_and_report(spark, files, out, capsys):
    cli.main(
        ["evaluate", "--customers", files[0], "--events", files[1], "--output", out]
    )
    assert "proceed_with_conditions" in capsys.readouterr().out
    out = get_latest_release_path(spark, out)

    for dataset, cases, first_line in (
        ("customers", CUSTOMERS, 2),
        ("events", EVENTS, 1),
    ):
        expected = {
            line_number: codes
            for line_number, (_, codes) in enumerate(cases, start=first_line)
            if codes
        }
        rejected = read_json_lines(f"{out}/{dataset}/outcome=rejected")
        assert {row["line_number"]: row["error_codes"] for row in rejected} == expected
        assert len(read_json_lines(f"{out}/{dataset}/outcome=accepted")) == len(
            cases
        ) - len(expected)
    records = {
        row["line_number"]: row["record"] for row in read_json_lines(f"{out}/events")
    }
    assert (
        records[1] == json.loads(make_event_json("1", "a", extra={"kept": [1]}))
        and records[13] is None
    )

    (report,) = read_json_lines(f"{out}/report/deliveries")
    assert list(report["customers"].values())[:3] == [12, 4, 8]
    assert list(report["events"].values())[:4] == [13, 12, 5, 8]
    assert list(report["coverage"].values()) == [4, 4, 100, 72.73]
    assert report["reconciliation"] == {
        "customers_balance": True,
        "events_balance": True,
    }
    profiles = read_column_profiles(out, "customers")
    assert sorted(profiles) == sorted(CUSTOMER_FIELDS)
    assert profiles["email"]["null_count"] == 1
    assert profiles["customer_id"]["distinct_count"] == 10
    assert report["events"]["rejection_counts"][ORPHAN] == 3
    assert len(report["customers"]["rejection_counts"]) == 8


def test_evaluation_profiles_all_json_fields_and_ignores_field_order(spark, files, out):
    wide_event = make_event_json("1", "a", **{f"member{i}": i for i in range(1099)})
    ordered_event = make_event_json("2", "a", "purchase", amount=int("9" * 1200))
    reversed_event = json.dumps(
        dict(reversed((json.loads(ordered_event) | {"event_id": "3"}).items()))
    )
    Path(files[1]).write_text("\n".join([wide_event, ordered_event, reversed_event]))
    evaluate_deliveries(spark, *files, out)

    out = get_latest_release_path(spark, out)
    assert len(read_column_profiles(out, "events")) == 1105
    assert read_column_profiles(out, "events")["amount"]["distinct_count"] == 1
    accepted = sorted(
        read_json_lines(f"{out}/events/outcome=accepted"), key=itemgetter("line_number")
    )
    assert [row["record"] for row in accepted] == list(
        map(json.loads, [wide_event, ordered_event, reversed_event])
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_reported_event_profiles_match_full_parse(spark, request, data, out):
    tables = request.getfixturevalue(data)
    evaluate_deliveries(
        spark, tables.path("partner_customers"), tables.path("partner_events"), out
    )
    profiles = read_json_lines(f"{get_latest_release_path(spark, out)}/report/profiles")
    get_stats = itemgetter("delivery_id", "column_name", "null_count", "distinct_count")
    assert sorted(
        get_stats(row) for row in profiles if row["dataset"] == "events"
    ) == sorted(map(itemgetter(0, 1, 3, 4), event_member_profile(tables)))


def test_query_command_writes_all_rows(spark, sample, out):
    name = "partner_customer_validation"
    cli.main(["query", "--name", name, "--data-dir", sample.folder, "--output", out])
    assert spark.read.parquet(out).count() == len(sample.partner_customers)


def read_exported_lines(release_path, report_name):
    part_files = sorted(Path(release_path, "reports", report_name).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
