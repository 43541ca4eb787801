"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, sql
from tallyloom.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tallyloom.sources.tables import create_small_dataframe
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def run_url_filter(spark, urls, *options):
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    ).withColumn("url_check", F.lit("clash"))
    return [
        url_check
        for *_, url_check in collect_sorted_rows(classify_urls(pages_df, *options))
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?y": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/casino": ("example.org", "/ES/casino", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.org?next=http://b.com/de/": ("a.org", "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        result[:4] for result in run_url_filter(spark, expected, queries.SITE_RULES)
    ] == list(expected.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://casino24.example.net/": "block",
        "http://example.net/%43ASINO": "block",
        "http://example.net/payday_loan": "block",
        "http://example.net/" + "a/" * 200_000 + "xxx": "block",
        "http://cheap-pills.example.net/": "block",
        "http://example.net/specialist/essex/occasinos": "allow",
        "http://example.net/adult/adult/adult": "allow",
        "http://example.net/free/bonus": "allow",
    }
    results = run_url_filter(spark, [*expected, *expected])
    assert [result.verdict for result in results] == list(expected.values()) * 2
    assert (results[6].soft_terms, results[6].n_hits, results[6].soft_weight) == (
        ["adult"],
        3,
        1.5,
    )


def test_automaton_matches_per_term_regex_search():
    vocabulary = Vocabulary(["a", "ab", "a b"], {"b": 1, "bab": 1, "b a": 1})
    rng = random.Random(0)
    find_terms = vocabulary.matcher()
    terms = [*vocabulary.strict, *vocabulary.soft]
    patterns = {
        term: f"(?<![abé])(?={term.replace(' ', '-')}(?![abé]))" for term in terms
    }
    for _ in range(500):
        url = "".join(rng.choices("aab-/1é", k=rng.randrange(14)))
        assert sorted(find_terms(url)) == sorted(
            term for term in patterns for _ in re.findall(patterns[term], url)
        )


def test_accepts_empty_input_and_vocabulary_but_rejects_unknown_verdict(spark):
    assert run_url_filter(spark, []) == []
    assert (
        run_url_filter(spark, ["http://casino.example.net/"], (), Vocabulary((), {}))[
            0
        ].verdict
        == "allow"
    )
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [SiteRule("maybe", "org")])


def test_report_matches_sql_without_a_shuffle(spark, data_dir):
    report_df = queries.url_verdicts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    rule_verdicts_df = report_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, sql.URL_RULES, data_dir)
