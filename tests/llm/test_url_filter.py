"""Tests for URL rule matching, including a comparison with a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from postpulse.llm.queries import URL_RULES
from postpulse.llm.url_filter import apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

RULE_SCHEMA = "verdict string, host string, path string"
CASES = [
    (
        "https://a.example.com/en/x?q=/y#z",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://WWW.Example.COM/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("://net/es/\U0010ffffz", "net", "/es/\U0010ffffz", "net/es/", "block"),
    ("x://É.net/fr/a://b\nc", "É.net", "/fr/a://b\nc", "net/fr/", "block"),
    ("http://a.net?/es/", "a.net", "", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"h://{'a.' * 20_000}net/es/", f"{'a.' * 20_000}net", "/es/", "net/es/", "block"),
]


def test_handles_edge_case_and_duplicate_urls(spark):
    pages = make_df(spark, "url string", [case[:1] for case in CASES * 2])
    pages = with_conflicting_columns(pages).withColumns(
        {"host": F.lit(7), "page": F.lit(None)}
    )
    rows = apply_url_rules(pages, make_df(spark, RULE_SCHEMA, URL_RULES)).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert sorted(actual, key=str) == sorted(CASES * 2, key=str)
    assert_conflicting_columns_preserved(rows)


def test_nested_rules_match_brute_force_across_many_partitions(
    spark, as_on_large_data, configure
):
    configure("spark.sql.shuffle.partitions", "23")
    rng = random.Random(5)

    def generate_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 3))
        for _ in range(120)
    ]
    url_parts = {generate_host_and_path(4, 5) for _ in range(1500)}

    def resolve_rule(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else ("block", None)

    pages = make_df(
        spark, "url string", [(f"http://{host}{path}",) for host, path in url_parts]
    )
    null_rules = [("block", None, "/"), (None, "a", None)]
    result_df = apply_url_rules(
        pages, make_df(spark, RULE_SCHEMA, rules + null_rules), default="block"
    )
    expected = sorted(
        (host, path, *resolve_rule(host, path)) for host, path in url_parts
    )
    assert collect_sorted(result_df, "host", "path", "verdict", "rule") == expected


def test_handles_empty_pages_or_rules(spark):
    pages = make_df(spark, "url string", [("http://a.net/es/",)])
    rules = make_df(spark, RULE_SCHEMA, URL_RULES)
    assert collect_sorted(
        apply_url_rules(pages, rules.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_unknown_verdict_raises(spark):
    rules = make_df(spark, RULE_SCHEMA, [("deny", "a", "")])
    with pytest.raises(Exception, match="unknown verdict in a URL rule: deny"):
        apply_url_rules(make_df(spark, "url string", [("x://a",)]), rules)
