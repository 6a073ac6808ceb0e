from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from seatwise.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from seatwise.llm.prefix_sums import with_exclusive_prefix_sum
from seatwise.llm.queries import source_mix
from seatwise.llm.recipe import TRAINING_MIXTURE
from seatwise.results import create_summary_df
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    split_words,
    write_corpus,
)


def test_prefix_sums_carry_across_slices_of_large_group(spark):
    rows = [
        ("hot" if n % 4 else None if n % 8 else "rare", n, n % 7) for n in range(400)
    ]
    df = create_summary_df(spark, rows, "key string, n long, value long")
    result_df = with_exclusive_prefix_sum(df, ["key"], ["n"], "value", "sum")
    expected = [
        (key, n, value, sum(row[2] for row in rows[:n] if row[0] == key))
        for key, n, value in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_excess_budget_from_capped_sources_is_redistributed_by_weight(spark, tmp_path):
    # A 1,500-word budget is split by weights 5, 2, 1, 5, 2. "Z" and "é" hit their caps
    # immediately, and redistributing their excess then caps "a".
    sizes = {"Z": 50, "a": 150, "b": 400, "é": 0, None: 400}
    rows = [
        (n, "word " * size, None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    mixed = source_mix(spark, write_corpus(tmp_path, rows)).collect()
    assert {row.source: row.source_size for row in mixed} == sizes
    targets = {"Z": 100, "a": 300, "b": 1100 / 3, "é": 0, None: 2200 / 3}
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, split_small_groups
):
    rng = random.Random(5)
    rows = [
        (n, "w " * rng.randint(0, 60), None, rng.choice(["hot", "hot", "a", "b", None]))
        for n in range(1500)
    ]
    plan = plan_mixture(make_docs_df(spark, rows), TRAINING_MIXTURE).collect()
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source, row.target, row.source_size].append(row)
    for (_, target, size), source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - target) < 60
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / size
            )
            < 1
        )
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(target / size), math.ceil(target / size)}
            <= {0, 1, 2}
        )
    assert_same_rows(
        plan_mixture(
            make_docs_df(spark, rows[::-1]).repartition(7), TRAINING_MIXTURE
        ).collect(),
        plan,
    )


def test_edge_case_rows_are_planned_and_sampled_unchanged(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    config = MixtureConfig({"web": 1, "books": 500, None: 1}, budget=1.5)
    plan = plan_mixture(docs_df, config).collect()
    assert_same_rows(
        [row[:3] for row in plan],
        [(row[0], row[3], len(split_words(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert {row.source for row in plan if row.copies} == {"web", "books", None}

    sampled = collect_checking_passthrough(mix_sources(docs_df, config))
    planned_counts = Counter(row[:3] for row in plan for _ in range(row.copies))
    assert (
        set(sampled) <= set(EDGE_CASE_ROWS)
        and Counter((row[0], row[3], len(split_words(row[1]))) for row in sampled)
        == planned_counts
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mixture(make_docs_df(spark, []), TRAINING_MIXTURE).collect() == []


def test_negative_weight_raises_value_error():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig([1, -1])
