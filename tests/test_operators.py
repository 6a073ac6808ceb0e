"""Tests comparing generic operators with plain Python results on data with a hot key, nulls and duplicates."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from seatwise.operators.joins import (
    MAX_BROADCAST_HASHES,
    salted_lookup_join,
    prefilter_by_keys,
)
from seatwise.operators.ordered import as_of_join, with_previous_values, with_row_number
from seatwise.operators.picks import get_earliest_per_key, get_latest_per_key
from seatwise.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys
from seatwise.operators.spans import build_month_end_spine
from seatwise.results import create_summary_df
from seatwise.session import checkpoint
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(3)
    keys = [rng.choice(["hot", None, f"key {rng.randrange(60)}"]) for _ in range(900)]
    ordered_records = [
        (key, time, rng.choice([*[None] * 30, time])) for time, key in enumerate(keys)
    ]
    return rng.sample(ordered_records, len(ordered_records))


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_summary_df(
        spark, records, "key string, time bigint, value bigint"
    ).repartition(8, "time")


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("split_small_groups")


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in checkpoint(df).select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_large_groups_as_hot_keys(rows, split_small_groups):
    hot_keys = HotKeys.of(rows, ["key"])
    assert {
        key for (key,) in rows.filter(hot_keys.is_hot()).select("key").collect()
    } == {"hot", None}
    assert set(hot_keys.tasks_by_hash.values()) == {16}


def test_small_table_has_no_hot_keys(rows):
    assert not HotKeys.of(rows, ["key"]).found


@pytest.mark.parametrize("size", [300_000, 1_000_000])
def test_many_keys_just_below_threshold_are_not_hot(spark, split_small_groups, size):
    assert not HotKeys.of(
        spark.range(size).selectExpr("id DIV 18 AS key"), ["key"]
    ).found


@pytest.mark.parametrize("size", [100_000, 30_000_000])
def test_hot_key_rows_per_task_stay_bounded_as_table_grows(spark, size):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 4_000)
    skewed_df = session.range(size).selectExpr(
        f"CASE WHEN id < 6000 THEN -1 WHEN id < {size // 3} THEN -2 ELSE id END key"
    )
    small_key_tasks, large_key_tasks = sorted(
        HotKeys.of(skewed_df, ["key"]).tasks_by_hash.values()
    )
    assert small_key_tasks == 2 and 1_800 < (size // 3 - 6000) / large_key_tasks < 4_400


def test_earliest_and_latest_per_key_order_nulls_last(spark):
    df = create_summary_df(
        spark,
        [(1, None, "a"), (1, 5, "b"), (1, 7, None), (None, None, "c")],
        "key int, time int, tag string",
    )
    assert_same_rows(
        get_earliest_per_key(df, ["key"], ["time"]).collect(),
        [(1, 5, "b"), (None, None, "c")],
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["time"]).collect(),
        [(1, 7, None), (None, None, "c")],
    )


def test_row_numbers_follow_sort_order(rows, records, either_way):
    counts_by_key, expected = Counter(), []
    for record in sorted(records, key=lambda record: -record[1]):
        counts_by_key[record[0]] += 1
        expected.append((*record, counts_by_key[record[0]]))
    assert_same_rows(
        with_row_number(rows, ["key"], [desc("time")], "number").collect(), expected
    )


def test_duplicates_are_distributed_across_partitions_and_numbered_consecutively(
    spark, split_small_groups
):
    duplicates_df = spark.range(0, 800, numPartitions=16).select(
        expr("id * 0 AS key"), expr("id * 0 AS time")
    )
    numbered_df = with_row_number(duplicates_df, ["key"], ["time"], "number")
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 801))
    assert largest_partition_fraction(numbered_df) < 0.4


def test_with_previous_values_returns_last_preceding_non_null_value(
    rows, records, either_way
):
    last_value, last_time, expected = {}, {}, []
    for key, time, value in sorted(records, key=lambda record: record[1]):
        expected.append((key, time, value, last_value.get(key), last_time.get(key)))
        last_time[key] = time
        last_value[key] = last_value.get(key) if value is None else value
    result_df = with_previous_values(
        rows, ["key"], ["time"], {"last_value": col("value"), "last_time": col("time")}
    )
    assert_same_rows(result_df.collect(), expected)


def test_as_of_join_matches_latest_change_at_or_before_row_time(
    rows, records, either_way
):
    change_times = defaultdict(list)
    for key, time, value in records:
        if key is not None and value is not None:
            change_times[key].append(time)
    expected = [
        (key, time, max((t for t in change_times[key] if t <= time), default=None))
        for key, time, _ in records
    ]
    joined_df = as_of_join(
        rows.drop("value"), rows.dropna(subset="value"), "key", "time", "change"
    )
    assert_same_rows(
        joined_df.select("key", "time", "change.value").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, rows, split_small_groups, how):
    lookup_df = create_summary_df(
        spark,
        [("hot", 1), ("key 3", 2), ("absent", 3), (None, 4)],
        "key string, found int",
    )
    assert_same_rows(
        salted_lookup_join(rows, lookup_df, "key", how, spread_by="time").collect(),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_join_distributes_duplicates_and_handles_narrower_key_type(
    spark, split_small_groups
):
    duplicates_df = spark.range(0, 3_200, numPartitions=32).select(
        expr("id * 0 AS key"), expr("id * 0 AS time")
    )
    lookup_df = create_summary_df(spark, [(0, "match")], "key int, found string").hint(
        "merge"
    )
    joined_df = salted_lookup_join(
        duplicates_df, lookup_df, "key", "inner", spread_by="time"
    )
    assert joined_df.count() == 3_200
    assert largest_partition_fraction(joined_df) < 0.5


def collect_with_executor_loss(df) -> list:
    """Collect one partition, unregister all shuffle output to force recomputation, then collect the rest."""
    row_iterator = df.toLocalIterator()
    first_row = next(row_iterator)
    spark_env = df.sparkSession._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [first_row, *row_iterator]


def test_salting_and_hot_key_splitting_are_deterministic_on_task_retry(
    spark, rows, split_small_groups
):
    lookup_df = create_summary_df(spark, [("hot", 1)], "key string, found int").hint(
        "merge"
    )
    salted_df = salted_lookup_join(rows, lookup_df, "key", "left", spread_by="value")
    assert_same_rows(
        collect_with_executor_loss(salted_df),
        rows.join(lookup_df, "key", "left").collect(),
    )

    expected_df = rows.withColumn(
        "number", expr("row_number() OVER (PARTITION BY key ORDER BY time)")
    )
    numbered_df = with_row_number(rows, ["key"], ["time"], "number")
    assert_same_rows(collect_with_executor_loss(numbered_df), expected_df.collect())


def test_prefilter_by_keys_applies_only_within_broadcast_threshold(spark, rows):
    batch_df = create_summary_df(spark, [("key 3",), (None,)], "key string")
    assert {
        row.key for row in prefilter_by_keys(rows, batch_df, ["key"], 2).collect()
    } == {"key 3", None}
    assert prefilter_by_keys(rows, batch_df, ["key"], MAX_BROADCAST_HASHES + 1) is rows


def test_month_end_spine_covers_whole_months_and_is_empty_for_reversed_range(spark):
    spine_df = build_month_end_spine(spark, date(2023, 12, 31), date(2024, 2, 1))
    assert [day for (day,) in spine_df.collect()] == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert build_month_end_spine(spark, date(2024, 3, 1), date(2024, 1, 1)).isEmpty()
