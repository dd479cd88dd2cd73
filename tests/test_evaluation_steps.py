"""Tests that the per-line evaluation steps parse each line only once, without data loss.

The events are synthetic, and some are deliberately corrupted.
"""

import re

import pytest
from pyspark.sql import functions as F

from feedgate.functions.json import transform_string_members
from feedgate.functions.numbers import canonical_number
from feedgate.operators.parsing import filter_json_objects
from feedgate.plans.partner import events, profiles
from feedgate.plans.partner.evaluation import EvaluationFiles
from feedgate.sources.landed import SCHEMAS
from feedgate.storage.scratch import materialize
from tests.support import assert_rows, get_executed_plan, rows_of
from tests.test_formats import generate_fuzz_inputs

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000
EVENT_JSON_PREFIX = (
    '{"event_id":"5","customer_id":"","event_type":"page_view",'
    '"event_timestamp":"2025-04-01","amount":5.0,"source":"web"'
)
EVENT_JSON_SUFFIXES = (
    "}",
    ',"a":"5e0","":null}',
    ',"a":5,"b":":,}"}',
    ',"a":{"source":"B"},"b":"c"}',
)


@pytest.fixture(scope="module")
def lines(spark):
    seeds = [EVENT_JSON_PREFIX + suffix for suffix in EVENT_JSON_SUFFIXES]
    seeds += [seed.replace('":', '": ').replace(',"', ', "') for seed in seeds]
    seeds += [seeds[0].replace("5.0", amount) for amount in ("null", '"5e0"', "0.5E1")]
    seeds.append(seeds[0].replace('"5"', "5"))
    raw_lines = [
        *seeds,
        *generate_fuzz_inputs(seeds, '",:aB05.\\ \xa0\xc9\u3000', count=4000),
    ]
    rows = [
        (line_number % 50, line_number, line)
        for line_number, line in enumerate(raw_lines)
    ]
    return materialize(spark.createDataFrame(rows, SCHEMAS["partner_events"]), "lines")


def test_member_profiling_does_not_need_raw_lines(lines):
    parsed_df = materialize(
        events.parse_events(lines, **profiles.profile_input_columns()), "parsed"
    )
    assert not {"line", "record"} & set(parsed_df.columns)
    expected = rows_of(profiles.profile_event_members(lines))
    assert_rows(profiles.profile_parsed_events(parsed_df), expected)
    assert (
        100
        < parsed_df.where("is_plain").count()
        < parsed_df.where("is_object").count() - 100
    )


def test_parse_codegen_stays_within_jit_method_size_limit(lines, capsys):
    events.parse_events(lines, "record", **profiles.profile_input_columns()).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_event_json_matches_full_string_normalisation(lines):
    normalised = transform_string_members("line", events._normalised_string)
    pairs = rows_of(
        filter_json_objects(lines, "line"),
        events.event_json().alias("a"),
        normalised.alias("b"),
    )
    assert len(pairs) > 200 and [pair for pair in pairs if pair[0] != pair[1]] == []


def test_records_round_trip_without_json_parsing(spark, out):
    rows = [
        (
            1,
            2,
            [],
            '{"note":"\xe9\u3000\U0001f600","record":[1.10],"delivery_id":9}',
            True,
        ),
        (-(2**63), 2**63 - 1, ["MISSING_EVENT_ID", "INVALID_EVENT_TYPE"], "{}", False),
        (None, None, ["MALFORMED_JSON"], "null", False),
    ]
    schema = (
        "delivery_id bigint, line_number bigint, error_codes array<string>, record string, "
        "accepted boolean"
    )
    files = EvaluationFiles(spark, f"{out}/outcome=accepted")
    files.write_records("events", spark.createDataFrame(rows, schema))
    assert_rows(files.read_records("events"), rows)
    assert "from_json" not in get_executed_plan(files.read_records("events"))


def test_numbers_are_canonicalised_without_regexp_extract(spark):
    too_large = "1e" + "9" * 38
    expected = {
        "5.00": "5e0",
        "+.5e1": "5e0",
        "-0012.50": "-125e-1",
        "1200.": "12e2",
        "0.010E-03": "1e-5",
        "-0.0e+7": "0",
        too_large: too_large,
        None: None,
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    canonical_df = materialize(input_df, "texts").withColumn(
        "spelling", canonical_number(F.col("text"))
    )
    assert_rows(canonical_df, expected.items())
    assert "regexp_extract" not in get_executed_plan(canonical_df)
