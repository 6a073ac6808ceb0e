"""Select the earliest or latest row of each group.

These operators use aggregates instead of ranking windows: each task reduces its rows to one per group
before the shuffle, so large groups cause no skew, and several selections can share one pass. In both
directions, non-null values in the ordering columns take precedence over nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when


def nulls_last_sort_key(order: Sequence[str]) -> list[Column | str]:
    """Return struct fields that sort by ``order`` with nulls last."""
    return [
        field for name in order for field in (isnull(name).alias(f"lacks_{name}"), name)
    ]


def earliest(
    order: Sequence[str], values: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Aggregate to a struct of ``order`` and ``values`` from the earliest row matching ``where``."""
    row = struct(*nulls_last_sort_key(order), *values)
    return F.min(row if where is None else when(where, row))


def latest(
    order: Sequence[str], values: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Aggregate to a struct of ``order`` and ``values`` from the latest row matching ``where``."""
    row = struct(*order, *values)
    return F.max(row if where is None else when(where, row))


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key. Null keys are treated as equal."""
    return _select_one_per_key(df, keys, order, earliest)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Null keys are treated as equal."""
    return _select_one_per_key(df, keys, order, latest)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(order, value_columns).alias("_picked")
    )
    return aggregated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
