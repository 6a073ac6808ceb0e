"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from seatwise.functions.numbers import zero_if_null
from seatwise.llm.corpus import get_shuffle_partitions
from seatwise.operators.joins import null_safe_join
from seatwise.session import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over preceding rows with the same ``keys``, sorted by ``order_by``.

    Rows are range-partitioned evenly, regardless of key boundaries. Prefix sums are computed within each
    partition, then offset by the totals of earlier partitions. Only a partition's first key can appear in
    an earlier one, so at most one row per partition is broadcast.
    """

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    num_partitions = get_shuffle_partitions(df)
    group_cols = [*keys, "_slice"]
    # The input partition id breaks ties, so that equal rows can also be split across partitions.
    ranged_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        num_partitions, *keys, *order_by, "_slice"
    )
    # Range bounds are resampled on each evaluation. The checkpoint pins every row to one partition.
    partitioned_df = checkpoint(ranged_df.withColumn("_slice", spark_partition_id()))

    totals = partitioned_df.groupBy(*group_cols).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *group_cols, sum_preceding(keys, ["_slice"]).alias("_carried")
    ).filter("_carried IS NOT NULL")
    local_sums = partitioned_df.repartitionById(num_partitions, "_slice").withColumn(
        output_col, sum_preceding(group_cols, order_by)
    )
    joined_df = null_safe_join(local_sums, broadcast(offsets), group_cols, "left")
    return joined_df.withColumn(
        output_col, zero_if_null(output_col) + zero_if_null("_carried")
    ).drop("_slice", "_carried")
