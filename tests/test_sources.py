"""Tests for line-numbered file, Kafka and paginated API sources. All test data is synthetic."""

import gzip
import json
import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from feedgate import cli
from feedgate.sources.api import ApiPollResult, HttpApi
from feedgate.sources.csv_files import read_csv_feed
from feedgate.sources.feeds import read_partner_events
from feedgate.sources.streams import parse_kafka_records, kafka_options
from feedgate.sources.text_files import read_lines
from feedgate.storage.releases import get_latest_release_path
from feedgate.streaming.envelopes import validate_envelopes
from tests.awkward import HEADER
from tests.model.inbox import parse_raw_csv_rows
from tests.support import assert_rows, crash_before_commit, get_executed_plan, rows_of

APRIL, MAY, JUNE = (datetime(2025, month, 1, tzinfo=UTC) for month in (4, 5, 6))


def with_file_basename(df):
    return df.withColumn("file_path", F.substring_index("file_path", "/", -1))


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = ["é" * (i % 7) for i in range(700)] + ["x" * 1000, "a\rb"]
    bom_lines = ["\ufefffirst", *lines]
    (tmp_path / "lf").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "crlf").write_bytes("\r\n".join(bom_lines).encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    files = {"lf": lines, "crlf": bom_lines, "packed.gz": lines}
    assert_rows(
        with_file_basename(read_lines(spark, str(tmp_path))),
        [
            (name, *numbered)
            for name in files
            for numbered in enumerate(files[name], start=1)
        ],
    )


def test_line_numbers_are_stable_after_split_size_changes(spark, configure, tmp_path):
    (tmp_path / "lines").write_text("".join(f"{i}\n" for i in range(1, 500)))
    lines_df = read_lines(spark, str(tmp_path)).drop("file_path")
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert_rows(lines_df, [(i, str(i)) for i in range(1, 500)])
    assert "FileScan text" not in get_executed_plan(lines_df)


def test_csv_record_numbering_handles_splits_and_multiline_fields(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    (tmp_path / "plain.csv").write_text(
        "a,b\n" + "".join(f"{n}, x \n\n" for n in range(200))
    )
    (tmp_path / "quoted.csv").write_text("a,b\n" + '"1\n2","q""q"\n' * 50 + "short\n")
    expected = [("plain.csv", i + 2, str(i), " x ") for i in range(200)]
    expected += [("quoted.csv", i + 2, "1\n2", 'q"q') for i in range(50)]
    records_df = with_file_basename(
        read_csv_feed(spark, str(tmp_path), ("a", "b")).records
    )
    assert_rows(records_df, [*expected, ("quoted.csv", 52, "short", None)])


def test_extra_csv_fields_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'a,b\r\n"x,y",12,50\r\nz,1\r\n')
    records_df = read_csv_feed(spark, str(tmp_path), ("a", "b")).records
    assert_rows(records_df.drop("file_path"), [(2, "x,y", "12,50"), (3, "z", "1")])


def test_csv_headers_and_parse_errors_are_handled_per_file(spark, tmp_path):
    (tmp_path / "swapped").write_text("b,note,a\n1,kept,2\n  \n3,,4\n")
    (tmp_path / "header only").write_text("a,b\n")
    (tmp_path / "unclosed").write_text('a,b\n1,"2\n' + "3,4\n" * 47)
    (tmp_path / "narrow.gz").write_bytes(gzip.compress(b"a\n5\n"))
    records_df, files_df = read_csv_feed(spark, str(tmp_path), ("a", "b"))
    assert_rows(
        with_file_basename(records_df),
        [
            ("swapped", 2, "2", "1", [("note", "kept")]),
            ("swapped", 3, None, "  ", []),
            ("swapped", 4, "4", "3", [("note", "")]),
            ("narrow.gz", 2, "5", None, []),
        ],
    )
    assert_rows(
        with_file_basename(files_df).select("file_path", "status", "missing_columns"),
        [
            ("swapped", "readable", []),
            ("header%20only", "readable", []),
            ("unclosed", "broken_quoting", None),
            ("narrow.gz", "readable", ["b"]),
        ],
    )


def test_chunked_csv_load_matches_whole_file_parse(
    spark, small_blocks, awkward, tmp_path, out
):
    rng = random.Random(0)
    fields = ["", " ", "a", 'a"b', '""', '"a,\n\n""b\r\n"', '"\n,"', '"\n"', "é"]
    contents = [row.content for row in awkward.inbox_objects] + [b"\n\r\n\n\n"]
    for _ in range(150):
        field_counts = rng.choices(range(1, 5), k=rng.randint(1, 9))
        records = [
            ",".join(rng.sample(fields, field_count)) for field_count in field_counts
        ]
        contents.append(
            ("email," + rng.choice(["\n", "\r\n\n"]).join(records)).encode()
        )
        contents.append(
            "".join(rng.choices(['"', ",", "\n", "a", "\r"], k=30)).encode()
        )
    (input_dir := tmp_path / "in").mkdir()
    for i, content in enumerate(contents):
        (input_dir / str(i)).write_bytes(content)

    cli.main(
        ["load-csv", "--folder", str(input_dir), "--columns", HEADER, "--output", out]
    )
    expected = [
        (str(n), *row)
        for n, data in enumerate(contents)
        for row in parse_raw_csv_rows(data)
    ]
    assert_rows(spark.read.parquet(get_latest_release_path(spark, out)), expected)


def test_delivery_id_is_parsed_from_partition_directory(spark, tmp_path):
    for delivery_id in (7, 8):
        (tmp_path / f"delivery_id={delivery_id}").mkdir()
        (tmp_path / f"delivery_id={delivery_id}" / "events.jsonl").write_text("{}\n")
    assert_rows(read_partner_events(spark, str(tmp_path)), [(7, 1, "{}"), (8, 1, "{}")])
    (tmp_path / "delivery_id=8" / "second.jsonl").write_text("{}\n")
    with pytest.raises(ValueError, match="delivery_id=N"):
        read_partner_events(spark, str(tmp_path))


def test_kafka_source_starts_at_earliest_offset_and_uses_declared_schemas(spark):
    options = kafka_options(
        "kafka://a.example:9092/shop.public.customers", batch_limit=10
    )
    assert (
        options["startingOffsets"] == "earliest"
        and options["maxOffsetsPerTrigger"] == "10"
    )
    payload = json.dumps({"event_id": "e", "email": "a@b.example", "note": "x" * 200})
    kafka_df = spark.createDataFrame(
        [(b"k", payload.encode(), "t", 2, 5, MAY)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert_rows(
        parse_kafka_records(kafka_df, "cdc_topic"), [("t", 2, 5, MAY, "k", payload)]
    )
    assert_rows(
        parse_kafka_records(kafka_df, "realtime_lines"),
        [(500_002, MAY, "t-2", payload)],
    )
    validated_df = validate_envelopes(parse_kafka_records(kafka_df, "stream_records"))
    assert rows_of(validated_df, "payload") == [(payload,)]


def partners(spark, count):
    return (
        spark.range(1, count + 1)
        .toDF("partner_id")
        .withColumn("watermark", F.lit(APRIL))
    )


def test_poll_ingests_complete_spans_and_resumes_from_partner_watermarks(
    spark, tmp_path, out
):
    def stub_pages(partner_id, start, end, *bodies):
        for page, body in enumerate(bodies, start=1):
            headers = {
                "Span-End": end.isoformat(),
                "Has-More": json.dumps(page < len(bodies)),
            }
            (tmp_path / f"{partner_id}-{start:%m}-{page}").write_text(
                json.dumps([headers, body])
            )

    url_template = f"{tmp_path}/{{partner_id}}-{{span_start:%m}}-{{page}}"
    api = HttpApi(
        url_template, lambda url: json.loads(Path(url).read_text()), max_attempts=1
    )
    landing = ApiPollResult(spark, out)
    stub_pages(1, APRIL, MAY, "a\nb\n", "c")
    stub_pages(2, APRIL, MAY, "d", "e")
    (tmp_path / "2-04-2").write_text("<html>maintenance</html>")
    with crash_before_commit("watermarks"):
        landing.poll(api, partners(spark, 2))
    landing.poll(api, partners(spark, 2))
    assert_rows(landing.lines().select("line"), map(tuple, "abc"))
    assert_rows(landing.watermarks.read(), [(1, MAY)])

    stub_pages(1, MAY, JUNE, "f")
    stub_pages(2, APRIL, MAY, "d", "e")
    landing.poll(api, partners(spark, 2))
    assert_rows(landing.lines().select("line"), map(tuple, "abcdef"))
    assert_rows(landing.watermarks.read(), [(1, JUNE), (2, MAY)])


def test_retries_only_transient_errors_up_to_max_attempts(spark, out):
    statuses_by_url = {"1": [503, 429, 200], "2": [503] * 9, "3": [404, 200]}

    def fetch(url):
        if (status := statuses_by_url[url].pop(0)) != 200:
            raise HTTPError(url, status, "refused", None, None)
        return {"Span-End": MAY.isoformat()}, ""

    api = HttpApi("{partner_id}", fetch, max_attempts=3, first_pause_seconds=0)
    landing = ApiPollResult(spark, out)
    landing.poll(api, partners(spark, 3), MAY)
    assert_rows(landing.pages.read().select("partner_id", "attempt"), [(1, 3)])
    assert_rows(
        landing.failures.read().groupBy("partner_id").count(), [(1, 2), (2, 3), (3, 1)]
    )
