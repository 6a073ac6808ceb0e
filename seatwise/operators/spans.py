"""Validity intervals at monthly grain.

A value that is valid until its next change is stored as a *span*: one row with the month numbers
``from_month`` and ``to_month``, both inclusive. Monthly totals are computed from the spans, so their
cost scales with the number of changes rather than changes times months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnotnull, lead, lit, sequence

from seatwise.functions.dates import month_end, month_number, month_number_of
from seatwise.operators.picks import get_latest_per_key


def build_month_end_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build a date spine with one ``month_end`` per month from ``start_date`` to ``end_date``, inclusive."""
    months_df = spark.range(
        month_number_of(start_date), month_number_of(end_date) + 1, numPartitions=1
    )
    return months_df.select(month_end(col("id").cast("int")).alias("month_end"))


def get_last_change_per_month(
    changes_df: DataFrame,
    key: str,
    date_column: str,
    tiebreakers: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the last change per key and month, with the month number as ``from_month``.

    Changes before the month of ``start_date`` are assigned to that month. Those with a null date or
    after the month of ``end_date`` are dropped. Same-day ties go to the highest ``tiebreakers`` values.
    """
    month = greatest(month_number(date_column), lit(month_number_of(start_date)))
    in_range_df = changes_df.filter(
        isnotnull(date_column) & (month <= month_number_of(end_date))
    ).withColumn("from_month", month)
    return get_latest_per_key(
        in_range_df, [key, "from_month"], [date_column, *tiebreakers]
    )


def with_span_ends(
    monthly_changes_df: DataFrame, key: str, end_date: date
) -> DataFrame:
    """Convert monthly changes to spans through the month of ``end_date``. Expects at most one row per key and month."""
    window = Window.partitionBy(key).orderBy("from_month")
    next_change_month = lead("from_month", 1, month_number_of(end_date) + 1).over(
        window
    )
    return monthly_changes_df.filter(
        col("from_month") <= month_number_of(end_date)
    ).withColumn("to_month", next_change_month - 1)


def explode_months(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per ``month_end`` that it covers."""
    months_df = spans_df.withColumn(
        "_month", explode(sequence("from_month", "to_month"))
    )
    return months_df.withColumn("month_end", month_end(col("_month"))).drop("_month")


def aggregate_spans_by_month(
    spans_df: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Sum each measure over the active spans for each ``month_end`` and group.

    Spans with the same bounds are pre-aggregated, so only those totals are exploded into months.
    """
    span_totals_df = spans_df.groupBy(*by, "from_month", "to_month").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return (
        explode_months(span_totals_df)
        .groupBy("month_end", *by)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
