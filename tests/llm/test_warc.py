"""Tests for WARC archives against plain gzip, and their index against a sort. Pages are synthetic."""

import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException

from feedgate.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from feedgate.llm.warc import read_archives, write_archives
from tests.llm.corpus import create_test_df, sort_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def rows_of(df, *columns):
    return sort_rows(map(tuple, df.select(*columns).collect()))


def test_records_round_trip_and_large_duplicates_become_revisits(spark, out):
    cases = [
        (1, "x://a/1", LARGE, 3),
        (None, "x://a/2", LARGE, 3),
        *[(3, "x://a/3", LARGE, None)] * 2,
        (4, "x://a/ b: c", SMALL, None),
        (5, "", SMALL, None),
        (6, None, None, None),
        (7, "x://a/", "", None),
        (8, "x://a/", EMBEDDED_WARC_HEADER, None),
        (9, "x://ü/", generate_text(1, 600_000), None),
    ]
    write_archives(
        create_test_df(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        out,
        archive_bytes=800,
    )
    expected = []
    for page_id, url, html, original_id in cases:
        payload = (html or "").encode()
        stored = (
            ("revisit", original_id, b"")
            if original_id
            else ("response", None, payload)
        )
        expected.append(
            (page_id, url, len(payload), hashlib.sha1(payload).hexdigest(), *stored)
        )
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    records_df = read_archives(spark, out)
    assert rows_of(records_df, "page_id", "url", *columns) == sort_rows(expected)
    index_columns = ("page_id", "url", "refers_to", "archive", "offset")
    assert rows_of(build_capture_index(records_df), *index_columns) == rows_of(
        records_df, *index_columns
    )

    for archive, offset, length in rows_of(records_df, "archive", "offset", "length"):
        record = gzip.decompress(
            Path(out, archive).read_bytes()[offset : offset + length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert (
            int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) == len(block) - 4
        )


def test_ignores_unlisted_archives_and_rejects_truncated_archives(spark, out):
    write_archives(
        create_test_df(
            spark, [(1, "x://a/\r\nWARC-Type: forged", "text")], PAGES_SCHEMA
        ),
        out,
    )
    (archive,) = Path(out).glob("*.warc.gz")
    Path(out, "of-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    records_df = read_archives(spark, out)
    assert rows_of(records_df, "url", "record_type") == [
        ("x://a/%0D%0AWARC-Type: forged", "response")
    ]
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends within the record"):
        read_archives(spark, out).collect()


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.lists(strategies.text("abé", max_size=3)).map(sorted))
)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(line for run in runs for line in run)


def test_url_keys(spark):
    cases = [
        ("https://me@WWW.Site.example:443/A b?c#d", "example,site)/A%20b?c"),
        ("http://site.example", "example,site)/"),
        (None, ")/"),
    ]
    urls_df = create_test_df(spark, cases, "url string, expected string")
    assert rows_of(urls_df, "url", url_key("url")) == sort_rows(cases)


def test_captures_are_sorted_and_numbered_across_shards(spark, out):
    rng = random.Random(0)
    start = datetime(2025, 3, 1, tzinfo=UTC)
    sites = [rng.choice(["hot", f"s{rng.randrange(40)}"]) for _ in range(400)]
    timestamps = [start + timedelta(minutes=rng.randrange(500)) for _ in sites]
    pages = [
        (n, f"x://{site}.example/", "", timestamps[n]) for n, site in enumerate(sites)
    ]
    write_archives(
        create_test_df(spark, pages, f"{PAGES_SCHEMA}, seen timestamp"),
        out,
        "seen",
        archive_bytes=9000,
    )
    index_df = build_capture_index(read_archives(spark, out), captures_per_shard=30)
    rows = index_df.orderBy("shard", "position").collect()

    capture_counts, expected = Counter(), []
    for key, timestamp in sorted(
        zip((f"example,{site})/" for site in sites), timestamps, strict=True)
    ):
        capture_counts[key] += 1
        expected.append((key, f"{timestamp:%Y%m%d%H%M%S}", capture_counts[key]))
    assert [(row.url_key, row.timestamp, row.capture) for row in rows] == expected
    assert max(Counter(row.shard for row in rows).values()) < 60


def test_empty_input_returns_no_captures(spark, out):
    write_archives(create_test_df(spark, [], PAGES_SCHEMA), out)
    assert build_capture_index(read_archives(spark, out)).collect() == []
