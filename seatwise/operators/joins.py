"""Unions, and equi-joins that handle hot and null keys.

Lookup tables grow with the data, so whether to broadcast one is left to Spark, which decides from
its measured size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from seatwise.operators.skew import HotKeys

# Key hashes have a fixed width, so this limit keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_HASHES = 1_000_000

_SALT = "_salt"


def salted_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts_df`` many-to-one to ``lookup_df``, salting hot keys to distribute them across tasks.

    Only hot keys are salted, and only their lookup rows are replicated. Spark's adaptive skew join
    is not enough: it skips joins whose other side comes directly from an aggregate, as
    most lookups do.

    The salt is a hash of the ``spread_by`` column and the row's input partition ID. This distributes
    even exact duplicates, and gives each row the same salt when a lost task is retried.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` if the keys can
    be counted more cheaply than by computing ``facts_df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    hot = hot or HotKeys.of(facts_df, keys)
    salted_df, replicated_df, join_keys = salt_hot_keys(
        facts_df, lookup_df, hot, F.hash(spread_by, spark_partition_id())
    )
    return salted_df.join(replicated_df, join_keys, how).drop(_SALT)


def salt_hot_keys(
    facts_df: DataFrame, lookup_df: DataFrame, hot: HotKeys, salt_expr: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the facts with hot keys salted by ``salt_expr``, the lookup replicated per salt, and the join keys."""
    if not hot.found:
        return facts_df, lookup_df, list(hot.keys)
    num_salts = hot.tasks()
    # Equal keys only produce the same hash if their data types match.
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(facts_df.schema[key].dataType) for key in hot.keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        facts_df.withColumn(_SALT, pmod(salt_expr, num_salts)),
        replicated_df,
        [*hot.keys, _SALT],
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left_df``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    incoming_count: int,
) -> DataFrame:
    """Prefilter ``existing_df``, keeping at least every row whose keys occur in ``incoming_df``.

    If the row count ``incoming_count`` is small enough, the incoming key hashes are broadcast to
    avoid shuffling the unmatched rows of a large table. Otherwise ``existing_df`` is returned unfiltered.
    """
    if incoming_count > MAX_BROADCAST_HASHES:
        return existing_df
    hashes_df = incoming_df.select(xxhash64(*keys).alias("_hash"))
    return existing_df.join(
        broadcast(hashes_df), xxhash64(*keys) == col("_hash"), "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
