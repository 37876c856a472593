"""Tests for the URL filter's site rules and vocabulary. All URLs are fictitious."""

import pytest

from loglens.llm import queries
from loglens.llm.urls import Vocabulary, classify_urls
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns


def collect_url_verdicts(spark, urls, *columns, **options):
    pages = with_conflicting_columns(
        create_df(spark, list(enumerate(urls)), "page_id long, url string")
    )
    return collect_tuples(classify_urls(pages, **options).orderBy("page_id"), *columns)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.NET/x?y=/en/": ("a.net", "/x", "net/", "block"),
        "http://M.Example.net/en/casino#top": (
            "m.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow"),
        "http://ÉA.planet/\n": ("Éa.planet", "/\n", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, cases, "host", "path", "rule", "verdict", rules=queries.SITE_RULES
    ) == list(cases.values())


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = {"a.b.test/": "allow", "b.test/xy": "block"}
    assert (
        collect_url_verdicts(spark, ["http://a.b.test/xyz"] * 2, "rule", rules=rules)
        == [("b.test/xy",)] * 2
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://Casino777.test/": (["casino"], "block"),
        "http://a.test/%63asino": (["casino"], "block"),
        "http://essex.test/specialist/alphabets": ([], "allow"),
        "http://free.test/free/free": (["free"], "allow"),
        "http://cheap-pills.test/": (["cheap", "pills"], "block"),
        "http://a.test/buy?click": (["buy", "click"], "allow"),
        "http://a.test/buy?click#win": (["buy", "click", "win"], "block"),
        "http://a.test/" + "b/" * 500_000 + "xxx": (["xxx"], "block"),
    }
    assert collect_url_verdicts(spark, cases, "terms", "verdict") == list(
        cases.values()
    )


def test_empty_table_and_empty_vocabulary(spark):
    assert collect_url_verdicts(spark, [], "verdict", rules=queries.SITE_RULES) == []
    assert collect_url_verdicts(
        spark, ["http://casino.test/"], "verdict", vocabulary=Vocabulary((), {})
    ) == [("allow",)]


def test_vocabulary_rejects_soft_term_that_would_block_alone():
    with pytest.raises(ValueError, match="soft term"):
        Vocabulary(soft={"free": 6})


def test_query_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.url_verdicts(spark, small_tables),
        small_tables,
        queries.URL_VERDICTS_SQL,
    )
