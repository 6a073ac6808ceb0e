"""Tests that the hash prefilters, which avoid shuffling unchanged rows during a refresh, never lose rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from seatwise.operators import sieve
from seatwise.results import create_summary_df
from seatwise.sources import tables
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS
from tests.comparison import assert_same_rows
from tests.rows import use


def test_results_are_exact_under_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("long"))
    df = create_summary_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), *[(None, "c")] * 2],
        "id long, value string",
    )
    assert_same_rows(
        sieve.count_row_occurrences(df, "id").collect(),
        [(1, "a", 2), (1, "b", 1), (2, "a", 1), (None, "c", 2)],
    )
    excluded_keys_df = create_summary_df(spark, [(1,), (None,)], "id long")
    assert sieve.bloom_anti_join(df, excluded_keys_df, ["id"]).collect() == [(2, "a")]


def test_bloom_anti_join_matches_keys_of_different_types(spark):
    assert sieve.bloom_anti_join(
        spark.range(2), create_summary_df(spark, [(1,)], "id int"), ["id"]
    ).collect() == [(0,)]
