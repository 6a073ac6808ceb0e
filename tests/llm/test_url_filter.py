"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seatwise.llm.calibration import fit_logistic
from seatwise.llm.ngram_table import NgramTable
from seatwise.llm.queries import url_verdicts
from seatwise.llm.recipe import URL_RULES
from seatwise.llm.url_filter import UrlModel, apply_rules, classify_urls
from seatwise.results import create_summary_df
from tests.comparison import assert_same_rows
from tests.llm.documents import read_parquet_rows

# Maps each URL to its expected host, path and matching rule.
PARSED_URLS = {
    "http://Example.ORG/en/2?x=/y#z": ("example.org", "/en/2", "org/"),
    "http://www.example.org/en/17": ("www.example.org", "/en/17", "example.org/en/1"),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://a.com/de/" + "x" * 100_000: ("a.com", "/de/" + "x" * 100_000, "com/de/"),
    "http://com/fr/\n1": ("com", "/fr/\n1", "com/fr/"),
    "http://a.com/DE/1": ("a.com", "/DE/1", None),
    "http://a.org": ("a.org", "", None),
    "http://a.org?to=http://b.org/": ("a.org", "", None),
    "http://É.org:80/": ("É.org:80", "/", None),
    "a.org/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, rows):
    conflicting_cols = [
        lit(name).alias(name)
        for name in ("host", "path", "rule", "verdict", "best", "label", "text")
    ]
    return create_summary_df(spark, rows, "page_id long, url string").select(
        "*", *conflicting_cols
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        *enumerate(PARSED_URLS),
        *((None, url) for url in PARSED_URLS),
        (0, next(iter(PARSED_URLS))),
    ]
    classified = classify_urls(make_pages_df(spark, rows), URL_RULES).collect()
    assert_same_rows(
        [row[:4] for row in classified],
        [(page_id, *PARSED_URLS[url]) for page_id, url in rows],
    )
    assert all(row.verdict == URL_RULES[row.rule] for row in classified if row.rule)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in classified
    )


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    rng = random.Random(7)
    topics = {
        "block": ["casino", "jackpot", "pills", "win"],
        "allow": ["library", "history", "garden", "museum"],
    }

    def make_url(verdict: str, domain: str) -> str:
        return f"https://{rng.choice(topics[verdict])}.{domain}/{'-'.join(rng.choices(topics[verdict], k=5))}"

    expected = [rng.choice(list(topics)) for _ in range(100)]
    urls = [make_url(verdict, "other.test") for verdict in expected]
    urls += [
        make_url(verdict, f"{verdict}.test") for verdict in topics for _ in range(200)
    ]
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(urls)),
        {f"{verdict}.test/": verdict for verdict in topics},
    )
    assert [
        row.verdict for row in sorted(classified_df.filter("rule IS NULL").collect())
    ] == expected


def test_distributed_model_matches_broadcast_model_without_collecting_to_driver(
    spark, monkeypatch
):
    urls = [
        f"http://host{n}.com/{('de', 'fr', 'it')[n % 3]}/{n * n}" for n in range(120)
    ]
    pages_df = make_pages_df(
        spark, [*enumerate(urls), *((None, url) for url in PARSED_URLS), (0, urls[0])]
    )
    expected = classify_urls(pages_df, URL_RULES).collect()
    monkeypatch.delattr(NgramTable, "_collected")
    distributed_model = UrlModel.fit(apply_rules(pages_df, URL_RULES), max_grams=10)
    assert Counter(
        classify_urls(pages_df, URL_RULES, distributed_model).collect()
    ) == Counter(expected)


def test_calibration_recovers_known_logistic_coefficients():
    ratios = np.linspace(-3, 3, 61)
    total_counts = np.full(61, 1e6)
    blocked_counts = total_counts / (1 + np.exp(1 - 4 * ratios))
    assert fit_logistic(
        ratios, total_counts, blocked_counts, np.zeros(2), spread=5
    ) == pytest.approx([4, -1], abs=1e-3)


def test_single_class_or_empty_training_set_blocks_nothing(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.org/"), (2, "http://a.net/")]), URL_RULES
    )
    assert [
        (row.verdict, row.block_probability) for row in classified_df.collect()
    ] == [("allow", 0.5)] * 2
    assert classify_urls(make_pages_df(spark, []), {}).collect() == []


def test_sample_probabilities_match_rule_block_rate(spark, large_dir):
    classified = url_verdicts(spark, large_dir).collect()
    assert sorted(row[:1] for row in classified) == sorted(
        read_parquet_rows(large_dir, "pages", "page_id")
    )
    matched_rows = [row for row in classified if row.rule]
    block_rate = fmean(row.verdict == "block" for row in matched_rows)
    assert fmean(row.block_probability for row in matched_rows) == pytest.approx(
        block_rate, abs=0.05
    )
    assert (
        fmean(
            (row.block_probability > 0.5) == (row.verdict == "block")
            for row in matched_rows
        )
        > 0.9
    )
