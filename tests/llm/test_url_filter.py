"""Tests for URL filter rules and the boosted-tree fallback classifier. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pytest

from curbflow.llm import jobs
from curbflow.llm.url_filter import (
    LEXICAL_FEATURES,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"

CASES = {
    "ftp://WWW.Example.com/en/A?x#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://net/es/\n1#/fr/": ("net", "/es/\n1", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.com?u=http://b.net/fr/": ("a.com", "", None, "allow"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        spark.createDataFrame([("http://a.org/", None)], LABELLED_URL_SCHEMA)
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark, untrained):
    rows = [(url, "mine", "mine", "mine") for url in CASES] * 2
    pages = spark.createDataFrame(
        rows, "url string, host string, entropy string, page string"
    )
    classified = classify_urls(pages, untrained, jobs.URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == CASES
    assert [(row.entropy, row.page) for row in classified] == [("mine", "mine")] * len(
        rows
    )
    assert classify_urls(pages.limit(0), untrained).collect() == []


def test_rule_tiebreak_prefers_longer_host_then_block(spark, untrained):
    pages = spark.createDataFrame(
        [("http://a.org/x/",), ("http://b.org/",)], "url string"
    )
    rules = [UrlRule("block", "org", "/x/"), UrlRule("allow", "a.org")]
    rules += [UrlRule("allow", "b.org"), UrlRule("block", "b.org")]
    classified = classify_urls(pages, untrained, rules).collect()
    assert [row.verdict for row in classified] == ["allow", "block"]


def test_entropy_feature(spark):
    url = "http://é.org/aab?😀"
    entropy_df = spark.createDataFrame([(url,)], "url string").selectExpr(
        LEXICAL_FEATURES["entropy"]
    )
    expected = -sum(n / len(url) * log2(n / len(url)) for n in Counter(url).values())
    assert entropy_df.first()[0] == pytest.approx(expected)


def test_held_out_accuracy(spark):
    rng = random.Random(0)

    def make_labelled_url():
        name = "".join(rng.choices("abcdefghij", k=rng.randint(4, 9)))
        tld = rng.choice(["org", "com", "edu", "zip", "top"])
        query = "&".join(
            f"p{n}={rng.randint(0, 999)}" for n in range(rng.randint(0, 5))
        )
        return (
            f"https://{name}.{tld}/{name}?{query}",
            tld in ("zip", "top") or "p3" in query,
        )

    train_rows = [make_labelled_url() for _ in range(2000)] + [
        (None, True),
        ("", False),
    ]
    model = fit_url_model(
        spark.createDataFrame(train_rows, LABELLED_URL_SCHEMA), sample_rows=1000
    )
    held_out_df = spark.createDataFrame(
        [make_labelled_url() for _ in range(500)], LABELLED_URL_SCHEMA
    )
    correct_df = classify_urls(held_out_df, model).where(
        "blocked = (verdict = 'block')"
    )
    assert correct_df.count() >= 490


def test_classifies_sample_in_jvm_without_shuffle(spark, sample_dir):
    classified_df = jobs.filter_urls(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|html", get_physical_plan(classified_df)
    )
    rows = classified_df.collect()
    assert len(rows) == jobs.read_corpus_table(spark, sample_dir, "pages").count()
    matches_model = [
        (row.verdict == "block") == (row.block_score > 0.5) for row in rows
    ]
    assert all(
        is_match for is_match, row in zip(matches_model, rows) if row.rule is None
    )
    assert sum(matches_model) > 0.95 * len(rows)
