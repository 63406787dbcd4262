"""Test URL parsing, rule precedence and hash collision handling in the URL filter."""

import pytest

from hireloom import runtime
from hireloom.llm.queries import URL_RULES
from hireloom.llm.url_filter import filter_urls
from tests.support import assert_rows_equal, rows

RULE_SCHEMA = "host string, path string, verdict string"
CASES = [
    (
        "https://WWW.Example.ORG/es/7?x=/en/1",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
    ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
    (
        "://" + "a." * 5000 + "com/de/" + "b/" * 5000,
        "a." * 5000 + "com",
        "/de/" + "b/" * 5000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def apply_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return filter_urls(pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options)


@pytest.mark.parametrize("broadcast", [True, False])
def test_applies_longest_matching_rule_to_each_row(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    result_df = apply_url_filter(spark, [case[0] for case in CASES * 2], URL_RULES)
    assert_rows_equal(
        rows(result_df, "url", "host", "path", "rule", "verdict"), CASES * 2
    )


def test_full_digest_resolves_hash_prefix_collisions(spark):
    rules = [(f"h{i}.net", "/", "allow") for i in range(0, 900, 3)]
    urls = [f"http://h{i}.net/a" for i in range(900)]
    verdicts = dict(
        rows(
            apply_url_filter(spark, urls, rules, default="block", prefix_bytes=1),
            "url",
            "verdict",
        )
    )
    assert [verdicts[url] for url in urls] == ["allow", "block", "block"] * 300


def test_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/ab", "block"),
        ("b.net", None, "allow"),
        ("B.net", "", "block"),
    ]
    invalid_rules = [(None, "/", "block"), ("a.net", "/abc", None)]
    result_df = apply_url_filter(
        spark, ["http://a.net/abc", "http://b.net"], rules * 2 + invalid_rules
    )
    assert_rows_equal(
        rows(result_df, "rule", "verdict"), [("a.net/", "allow"), ("b.net", "block")]
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    assert rows(apply_url_filter(spark, [], URL_RULES)) == []
    pages_df = spark.sql(
        "SELECT 'http://a.org/' AS url, 1 AS host, 2 AS verdict, 3 AS digest, 4 AS _key_hash, 5 AS stem"
    )
    result_df = filter_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA))
    assert rows(
        result_df, "host", "rule", "verdict", "digest", "_key_hash", "stem"
    ) == [("a.org", None, "allow", 3, 4, 5)]


def test_small_rule_set_avoids_shuffle_regardless_of_url_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 20)
    pages_df = spark.range(5000).selectExpr(
        "concat('http://h', id, '.example.org/es/', id) AS url"
    )
    result_df = filter_urls(pages_df, spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    assert (
        "Exchange hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(result_df.groupBy("rule", "verdict").count()) == [
        ("example.org/es/", "block", 5000)
    ]
