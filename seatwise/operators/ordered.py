"""Window operations for groups that may be too large for one task.

A window sends a whole group to one task. These operators use a plain window for non-hot keys.
Hot keys are split into consecutive range partitions; each partition gets its own window, and a
one-row summary of each partition carries the result over to the following partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from seatwise.functions.numbers import zero_if_null
from seatwise.operators.joins import null_safe_join
from seatwise.operators.skew import HotKeys
from seatwise.session import checkpoint

Order = Sequence[Column | str]

_RANGE_ID = "_slice"


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``. With no keys, all rows form one group."""

    def add_row_number(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return input_df.withColumn(output_column, row_number.cast("long"))

    def add_row_number_across_ranges(
        ranged_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        counts_df = ranged_df.groupBy(*partition_keys).count()
        offsets_df = counts_df.select(
            *partition_keys,
            F.sum("count")
            .over(_preceding_rows_window(keys, [_RANGE_ID]))
            .alias("_offset"),
        )
        numbered_df = _with_carryover(
            add_row_number(_repartition_by_range_id(ranged_df), partition_keys),
            offsets_df,
            partition_keys,
        )
        return numbered_df.withColumn(
            output_column, col(output_column) + zero_if_null("_offset")
        ).drop("_offset")

    return _apply_with_skew_handling(
        df, keys, order, hot, add_row_number, add_row_number_across_ranges
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its last non-null value in the key's preceding rows.

    Wrap a value in a struct to get the previous row's value even when it is null. Reverse
    ``order`` to look ahead.
    """

    def add_previous_values(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        preceding_rows = _preceding_rows_window(partition_keys, order)
        return input_df.withColumns(
            {
                name: last(value, True).over(preceding_rows)
                for name, value in values.items()
            }
        )

    def add_previous_values_across_ranges(
        ranged_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        carryover_names = {name: f"_carried_{name}" for name in values}
        is_last_row = (
            lead(lit(True))
            .over(Window.partitionBy(*partition_keys).orderBy(*order))
            .isNull()
        )
        windowed_df = add_previous_values(
            _repartition_by_range_id(ranged_df), partition_keys
        )
        last_rows_df = windowed_df.withColumn("_is_final", is_last_row).filter(
            "_is_final"
        )
        preceding_ranges = _preceding_rows_window(keys, [_RANGE_ID])
        carryover_df = last_rows_df.select(
            *partition_keys,
            *(
                last(coalesce(value, name), True)
                .over(preceding_ranges)
                .alias(carryover_names[name])
                for name, value in values.items()
            ),
        )
        filled_columns = {
            name: coalesce(name, carryover_names[name]) for name in values
        }
        return (
            _with_carryover(windowed_df, carryover_df, partition_keys)
            .withColumns(filled_columns)
            .drop(*carryover_names.values())
        )

    return _apply_with_skew_handling(
        df, keys, order, hot, add_previous_values, add_previous_values_across_ranges
    )


def as_of_join(
    facts_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    on: str,
    output_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a struct to each fact holding the latest change for its key at or before its ``on`` value.

    ``changes_df`` must have at most one row per ``key`` and ``on``; its other columns form the struct.
    The two sides are unioned into one timeline, so a fact is never paired with multiple changes.
    """
    value_columns = [column for column in changes_df.columns if column not in (key, on)]
    timeline_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        changes_df.dropna(subset=[key, on]).select(
            key,
            on,
            struct(*value_columns).alias("_change"),
            lit(False).alias("_is_fact"),
        ),
        allowMissingColumns=True,
    )
    matched_df = with_previous_values(
        timeline_df, [key], [on, "_is_fact"], {output_column: col("_change")}, hot
    )
    return matched_df.filter("_is_fact").drop("_is_fact", "_change")


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    return ranged_df.repartitionById(_get_shuffle_partitions(ranged_df), _RANGE_ID)


def _with_carryover(
    ranged_df: DataFrame, carryover_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Join the values that each key carries over from preceding range partitions.

    Only the first key in a partition can have carryover, so at most one row per partition is broadcast.
    """
    non_null_df = carryover_df.dropna(
        how="all",
        subset=[name for name in carryover_df.columns if name not in partition_keys],
    )
    return null_safe_join(ranged_df, broadcast(non_null_df), partition_keys, "left")


def _apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot: HotKeys | None,
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    apply_across_ranges: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    hot = hot or HotKeys.of(df, keys)
    if not hot.found:
        return apply_window(df, keys)

    # Break ties by input partition ID so that exact duplicates can also be split across ranges.
    hot_df = df.filter(hot.is_hot()).withColumn(_RANGE_ID, spark_partition_id())
    hot_df = hot_df.repartitionByRange(
        _get_shuffle_partitions(df), *keys, *order, _RANGE_ID
    )
    # Range boundaries are resampled on each evaluation. Checkpoint to pin every row to one range.
    ranged_df = checkpoint(hot_df.withColumn(_RANGE_ID, spark_partition_id()))
    return apply_window(df.filter(~hot.is_hot()), keys).unionByName(
        apply_across_ranges(ranged_df, [*keys, _RANGE_ID]).drop(_RANGE_ID)
    )
