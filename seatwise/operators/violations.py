"""Data quality checks. Each query returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull

from seatwise.operators.joins import salted_lookup_join
from seatwise.operators.skew import HotKeys


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` in the column, with its ``occurrences``."""
    return _count_values(df.filter(isnotnull(column)), column).filter(
        col("occurrences") > 1
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(isnull(column))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each ``value`` not in ``accepted_values``, with its ``occurrences``. Nulls are ignored."""
    return _count_values(df.filter(~col(column).isin(*accepted_values)), column)


def find_orphan_rows(
    df: DataFrame, parent_df: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose non-null ``key`` is missing from ``parent_df``."""
    non_null_df = df.filter(isnotnull(key))
    orphans_df = salted_lookup_join(
        non_null_df,
        parent_df.select(key),
        key,
        "left_anti",
        spread_by=df.columns[0],
        hot=hot,
    )
    return orphans_df.select(*df.columns)


def find_keys_with_multiple_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each ``key`` with multiple distinct non-null values in the column, with their count as ``variants``."""
    counts_df = df.groupBy(key).agg(count_distinct(column).alias("variants"))
    return counts_df.filter(col("variants") > 1)


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("occurrences"))
