"""Tests for URL filtering, using synthetic hosts and rules."""

from __future__ import annotations

from hazemill.llm import queries
from hazemill.llm.url_filter import RULE_SCHEMA, apply_url_rules, build_rule_index
from tests.llm.corpus import run_sql_definition, with_clashing_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    *queries.URL_RULES,
    ("block", "Ads*.test", None),
    ("block", "*", "/*.exe"),
    ("allow", "tie.test", "/a*"),
    ("block", "tie.test", "/*b"),
    ("block", "tie.test", "/*b"),
    ("block", "x.test", "/(a+)"),
    (None, "net", "/"),
    ("block", None, "/"),
]
# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/en/1",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("a://com/de/x://org/", "com", "/de/x://org/", "com/de/", "block"),
    ("http://É.net/x.com/de/", "É.net", "/x.com/de/", None, "allow"),
    ("http://a.ads7.test", "a.ads7.test", "", "ads*.test", "block"),
    ("http://ads7.testing", "ads7.testing", "", None, "allow"),
    ("http://b.net/a\n/setup.exe", "b.net", "/a\n/setup.exe", "*/*.exe", "block"),
    ("http://tie.test/ab", "tie.test", "/ab", "tie.test/*b", "block"),
    ("http://x.test/(a+)", "x.test", "/(a+)", "x.test/(a+)", "block"),
    ("http://x.test/" + "a" * 50_000, "x.test", "/" + "a" * 50_000, None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_to_each_row(spark):
    rows = [
        (None, CASES[0][0]),
        (None, CASES[0][0]),
        *enumerate(case[0] for case in CASES),
    ]
    result_df = apply_url_rules(
        with_clashing_columns(make_dataframe(spark, PAGE_SCHEMA, rows)),
        make_dataframe(spark, RULE_SCHEMA, RULES),
    )
    actual = collect_sorted_tuples(
        result_df, "page_id", "row", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [
        ("extra", *case) for case in (CASES[0], CASES[0], *CASES)
    ]
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_indexes_rule_by_least_frequent_complete_token(spark):
    token_rows = (
        [("",)] * 9
        + [(".org",)] * 5
        + [(".example",)] * 2
        + [("/en",)] * 3
        + [("/es",)]
    )
    index_df = build_rule_index(
        make_dataframe(spark, RULE_SCHEMA, RULES[:3] + RULES[6:7]),
        make_dataframe(spark, "token string", token_rows),
    )
    expected = [
        ("*/*.exe", ""),
        ("example.org/en/1", ".example"),
        ("example.org/es/", "/es"),
        ("org/", ".org"),
    ]
    assert collect_sorted_tuples(index_df, "rule", "token") == expected


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_dataframe(spark, PAGE_SCHEMA, []),
        make_dataframe(spark, RULE_SCHEMA, RULES),
    ).isEmpty()
    result_df = apply_url_rules(
        make_dataframe(spark, PAGE_SCHEMA, [(1, "http://a.org/")]),
        make_dataframe(spark, RULE_SCHEMA, []),
        default="block",
    )
    assert collect_sorted_tuples(result_df, "rule", "verdict") == [(None, "block")]


def test_url_verdicts_query_matches_sql_definition(spark, sample):
    assert_same_rows(
        queries.url_verdicts(spark, sample), run_sql_definition(sample, "url_verdicts")
    )
