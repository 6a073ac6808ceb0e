"""Tests for quality rules. Each synthetic low-quality text violates one rule."""

from __future__ import annotations

import random
import re
from collections import Counter

from seatwise.llm.quality_rules import (
    RULES,
    CascadeStep,
    assess_quality,
    order_rules,
    plan_cascade,
)
from seatwise.llm.queries import quality_verdicts
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_parquet_rows,
    split_words,
)

LOW_QUALITY_TEXTS = {
    "odd_word_length": " ".join(
        generate_text(n, 4).replace(" ", "") for n in range(60)
    ),
    "symbol_heavy": generate_text(1, 60).replace(" ", "# "),
    "repeated_lines": generate_text(1, 90) + "\nagain" * 9,
    "mostly_bullets": "\n".join(f"- {generate_text(n, 6)}" for n in range(12)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 6)}..." for n in range(12)),
    "few_real_words": " ".join(map(str, range(1000, 1060))),
    "shouting": generate_text(1, 60).upper(),
    "broken_encoding": generate_text(1, 60).replace("é", "�"),
    "filler_text": f"Lorem ipsum {generate_text(1, 60)}",
}


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(6), [
        "a",
        "b",
        "ab",
        "😀#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (9, "a a a a"),
        *((10 + n, "".join(rng.choices(fragments, k=n))) for n in range(400)),
    ]
    assessed = assess_quality(make_docs_df(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in assessed],
        [(row[0], *reference_metrics(row[1])) for row in rows],
    )
    assert not any(row.kept for row in assessed if row.base_failed)


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    docs_df = make_docs_df(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(1, 60)])
    )
    steps = [CascadeStep(name, condition, 1, 0) for name, condition in RULES.items()]
    for cascade in (steps, steps[::-1]):
        assert [
            row.rejected_by
            for row in sorted(assess_quality(docs_df, cascade).collect())
        ] == [*RULES, None]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        CascadeStep("symbols", RULES["symbol_heavy"], 1, 1),
        CascadeStep("trap", "raise_error('reached') IS NULL", 1, 0),
    ]
    assessed_df = assess_quality(
        make_docs_df(
            spark, [(1, LOW_QUALITY_TEXTS["symbol_heavy"]), (2, "short")]
        ).repartition(2),
        cascade,
    )
    assert sorted(assessed_df.select("doc_id", "rejected_by").collect()) == [
        (1, "symbols"),
        (2, "base"),
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    costs = {"thorough": 100, "cheap": 10, "twin": 12, "rare": 20}
    violation_counts = [
        ({"thorough", "cheap", "twin"}, 40),
        ({"thorough"}, 10),
        ({"rare"}, 5),
        (set(), 45),
    ]
    steps = order_rules(dict.fromkeys(costs, "true"), costs, violation_counts)
    assert [step.name for step in steps] == ["cheap", "rare", "thorough", "twin"]
    assert [step.rejection_rate for step in steps] == [0.4, 5 / 60, 10 / 55, 0]


def test_costs_and_rejection_rates_are_measured_on_sample(spark):
    slow_condition = "length(sha2(repeat(text, 20000), 512)) > 0 AND n_symbols > 0"
    docs_df = make_docs_df(
        spark,
        [
            (
                n,
                (
                    LOW_QUALITY_TEXTS["symbol_heavy"]
                    if n % 4 == 0
                    else generate_text(n, 60)
                ),
            )
            for n in range(20)
        ],
    )
    first, second = plan_cascade(
        docs_df, {"slow": slow_condition, "fast": "n_symbols > 0"}
    )
    assert (first.name, first.rejection_rate) == (
        "fast",
        0.25,
    ) and second.nanoseconds > first.nanoseconds > 0


def test_verdicts_match_sample_quality_labels(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.kept == bool(labels[row.doc_id])
        for row in labeled_rows
        if not row.base_failed
    )


def test_empty_input_returns_no_verdicts(spark):
    assert assess_quality(make_docs_df(spark, [])).collect() == []
