"""Tests for URL filtering. All URLs are synthetic."""

import pytest
import regex

from tallyworks.llm import queries
from tallyworks.llm.url_filter import Rule, UrlModel, filter_urls, fit_url_model
from tests.llm.corpus import generate_text
from tests.support import get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def test_parses_host_and_path_and_applies_rules(frame):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/english", "example.net", "/english", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("ftp://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.ORG/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        ("http://net/" + "x" * 200_000, "net", "/" + "x" * 200_000, "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = frame(PAGES_SCHEMA, [(n, url) for n, (url, *_) in enumerate(cases)])
    classified_df = queries.classify_urls(pages, frame(LABELLED_URLS_SCHEMA, [])).drop(
        "block_score"
    )
    assert collect_sorted_rows(classified_df) == [
        (n, *expected) for n, (_, *expected) in enumerate(cases)
    ]


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(frame):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    pages = frame(PAGES_SCHEMA, [(None, "http://a.org/abc")] * 2)
    classified_df = filter_urls(pages, UrlModel(-5.0), rules).select(
        "page_id", "rule", "verdict"
    )
    assert collect_sorted_rows(classified_df) == [(None, "org/ab", "block")] * 2
    assert filter_urls(pages.limit(0), UrlModel(-5.0), rules).count() == 0


def test_model_classifies_unseen_urls_by_host_and_path(spark, frame, sample_dir):
    templates = [
        ("http://{}-casino.test/", True),
        ("http://{}.test/casino-history", False),
        ("http://{}.test/buy-pills", True),
        ("http://{}.test/", False),
    ]
    urls = [
        (template.format(generate_text(n, 1)), blocked)
        for n in range(80)
        for template, blocked in templates
    ]
    model = fit_url_model(
        frame(
            LABELLED_URLS_SCHEMA, [*urls[:160], (None, True), ("http://x.test/", None)]
        )
    )
    classified_df = filter_urls(frame(LABELLED_URLS_SCHEMA, urls[160:]), model)
    assert all(
        (row.verdict == "block") == row.blocked for row in classified_df.collect()
    )
    plan = get_physical_plan(
        filter_urls(queries.read_corpus_table(spark, sample_dir, "pages"), model)
    )
    assert not regex.search("Python|Arrow|Exchange|UDF", plan)


@pytest.mark.parametrize("blocked, verdict", [(True, "block"), (False, "allow")])
def test_model_trained_on_single_class_predicts_that_class(frame, blocked, verdict):
    model = fit_url_model(frame(LABELLED_URLS_SCHEMA, [("http://a.test/", blocked)]))
    assert (
        filter_urls(frame(PAGES_SCHEMA, [(1, "http://b.test/")]), model).first().verdict
        == verdict
    )
