"""Tests for URL filtering rules and the Bloom filter cascades that store them."""

import pytest
from pyspark.sql.functions import col, lit

from pixelfold.llm import bloom, queries, statements, url_filter
from tests.llm.corpora import assert_matches_sql, make_df, with_conflicting_columns
from tests.support.compare import assert_rows_equal, physical_plan

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/x?q=/de/",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
    ("://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
    ("ftp://É.com/fr/é", "É.com", "/fr/é", "com/fr/", "allow"),
    (
        "x://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(params=["cascades", "join"])
def route(request, monkeypatch):
    """Run with Bloom filter cascades, then with the join fallback for oversized rule sets."""
    if request.param == "join":
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 0)
    return request.param


def make_pages(spark, urls):
    conflicting_columns = {name: lit(0) for name in ("host", "path", "rule")}
    return with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    ).withColumns(conflicting_columns)


def test_sample_pages_match_sql_without_join(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, statements.URL_VERDICTS_SQL, sample_dir)
    assert not any(
        operator in physical_plan(result)
        for operator in ("Join", "Exchange", "from_json")
    )


def test_join_fallback_for_oversized_rule_set_matches_sql(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 0)
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, statements.URL_VERDICTS_SQL, sample_dir)


def test_handles_edge_case_and_duplicate_urls(spark, route):
    rules_df = url_filter.create_rule_table(spark, queries.URL_RULES)
    result = url_filter.apply_url_rules(
        make_pages(spark, [case[0] for case in CASES * 2]), rules_df
    )
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert result.columns == make_pages(spark, []).columns
    assert ("Join" in physical_plan(result)) == (route == "join")


def test_handles_tied_conflicting_and_incomplete_rules(spark, route):
    rules = [("allow", "a.bc", "/"), ("block", "bc", "/xy"), ("allow", "d", None)]
    rules += [("block", "D", ""), ("block", None, "/"), (None, "e", "/")]
    rules_df = make_df(spark, "verdict string, host string, path string", rules)
    result = url_filter.apply_url_rules(
        make_pages(spark, ["x://a.bc/xy", "x://d", "x://e/"]), rules_df, "block"
    )
    expected = [("a.bc/", "allow"), ("d", "block"), (None, "block")]
    assert_rows_equal(result.select("rule", "verdict"), expected)


def test_rejects_malformed_rule(spark):
    with pytest.raises(Exception, match="Malformed rule"):
        url_filter.apply_url_rules(
            make_pages(spark, []),
            url_filter.create_rule_table(spark, [("deny", "a", "/")]),
        )


def test_handles_empty_pages_or_rules(spark, route):
    rules_df = url_filter.create_rule_table(spark, queries.URL_RULES)
    assert url_filter.apply_url_rules(make_pages(spark, []), rules_df).count() == 0
    result = url_filter.apply_url_rules(
        make_pages(spark, ["x://org/"]), url_filter.create_rule_table(spark, [])
    )
    assert_rows_equal(result.select("rule", "verdict"), [(None, "allow")])


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe = spark.range(300_000).select(col("id").cast("string").alias("key"))
    is_member = col("key").endswith("07")
    key = col("key")
    cascade = bloom.build_cascade(universe.filter(is_member), universe, 300_000)
    assert len(cascade.levels) > 2
    assert universe.filter(cascade.levels[0].passes(key) != is_member).count() > 0
    assert universe.filter(cascade.contains(key) != is_member).count() == 0
    assert sum(64 * len(level.words) for level in cascade.levels) < 20 * 3000
