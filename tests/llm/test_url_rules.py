"""Tests for sort-based URL rule matching against brute force. All URLs are synthetic."""

import random

import pytest

from feedgate.llm.url_rules import RULES_SCHEMA, classify_urls
from tests.llm.corpus import create_test_df, check_and_collect, sort_rows


def run_url_rules(spark, urls, rules, *columns, **options):
    pages_df = create_test_df(
        spark, [(url, "replaced") for url in urls], "url string, verdict string"
    )
    return check_and_collect(
        classify_urls(pages_df, create_test_df(spark, rules, RULES_SCHEMA), **options),
        *columns,
    )


@pytest.mark.parametrize("ranges", [1, 23])
def test_nested_rules_match_brute_force_across_partitions(spark, configure, ranges):
    configure({"spark.sql.shuffle.partitions": ranges})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(ranges)

    def generate_address():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/🙂", k=rng.randint(0, 4)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [generate_address() for _ in range(400)] + [
        ("a.a", f"/x{n}") for n in range(200)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]

    urls = [f"https://{host}{path}?q" for host, path in addresses]
    actual = run_url_rules(spark, urls, rules, "host", "path", "rule", "verdict")
    assert actual == sort_rows(find_longest_match(*address) for address in addresses)


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/p" * 200_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("site.example/p", "", "", None),
        ("HTTP://ÉA.Site.Example#/p", "Éa.site.example", "", "example"),
        ("x://site.example/P?u=y://z/", "site.example", "/P", "example"),
        ("x://website.example/p", "website.example", "/p", "example"),
        ("x://site.example:80/p", "site.example:80", "/p", None),
        *[(f"x://site.example{long_path}", "site.example", long_path, "site.example/p")]
        * 2,
    ]
    rules = [("Site.example", "/p", "block"), ("example", None, "block")] * 2
    rules += [(None, "/", "block"), ("", "", "block"), ("website.example", "/", None)]
    actual = run_url_rules(
        spark, [case[0] for case in cases], rules, "url", "host", "path", "rule"
    )
    assert actual == sort_rows(cases)


def test_empty_tables(spark):
    assert run_url_rules(spark, [], [("example", "/", "block")]) == []
    assert run_url_rules(spark, ["x://example/"], [], "verdict", default="block") == [
        ("block",)
    ]
