"""Column-level profiling of the raw extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    stack,
    when,
)

from seatwise.functions.numbers import zero_if_null, total
from seatwise.functions.text import trim_spaces
from seatwise.operators.cleaning import StandardizationRule
from seatwise.results import create_summary_df
from seatwise.sources.schemas import TEXT


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank, padding and length metrics for strings.

    All columns are profiled in one scan. Each cell is unpivoted into a row with one value column per data
    type, which avoids casting, and rows are pre-aggregated by value before the metrics are computed.
    """
    data_types = list(dict.fromkeys([TEXT, *(field.dataType for field in df.schema)]))
    value_cols = [f"slot_{i}" for i in range(len(data_types))]
    typed_nulls = [lit(None).cast(data_type) for data_type in data_types]
    stack_args = [
        arg
        for position, field in enumerate(df.schema)
        for arg in (
            lit(position),
            *(
                field.name if t == field.dataType else null
                for t, null in zip(data_types, typed_nulls)
            ),
        )
    ]
    unpivoted_df = df.select(
        stack(lit(len(df.columns)), *stack_args).alias("position", *value_cols)
    )
    value_counts_df = unpivoted_df.groupBy("position", *value_cols).count()

    string_value = col(value_cols[0])
    is_not_null = expr(
        " OR ".join(f"{col_name} IS NOT NULL" for col_name in value_cols)
    )
    metrics_df = value_counts_df.groupBy("position").agg(
        total("count").alias("row_count"),
        total("count", ~is_not_null).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        total("count", trim_spaces(string_value) == "").alias("blank_count"),
        total("count", ~trim_spaces(string_value).isin(lit(""), string_value)).alias(
            "padded_count"
        ),
        F.max(length(string_value)).cast("long").alias("max_length"),
    )

    column_metadata = [
        (position, field.name, field.dataType == TEXT)
        for position, field in enumerate(df.schema)
    ]
    columns_df = create_summary_df(
        df.sparkSession,
        column_metadata,
        "position int, column_name string, is_text boolean",
    )
    return columns_df.join(metrics_df, "position", "left").select(
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            when(col("is_text"), zero_if_null(name)).alias(name)
            for name in ("blank_count", "padded_count")
        ),
        "max_length",
    )


def profile_category_variants(
    df: DataFrame, rules: Mapping[str, StandardizationRule]
) -> DataFrame:
    """Count raw variants, total rows and rows changed by cleaning for each column and cleaned value.

    Rows are pre-aggregated by raw value, so each variant is cleaned only once.
    """
    value_counts_df = (
        df.unpivot([], list(rules), "column_name", "raw")
        .groupBy("column_name", "raw")
        .count()
    )
    raw_value = col("raw")
    cleaned_value = coalesce(
        *(
            when(col("column_name") == name, rule.style(raw_value))
            for name, rule in rules.items()
        )
    )
    return (
        value_counts_df.withColumn("cleaned_value", cleaned_value)
        .groupBy("column_name", "cleaned_value")
        .agg(
            count(raw_value).alias("raw_spellings"),
            F.sum("count").alias("row_count"),
            total("count", raw_value != col("cleaned_value")).alias("changed_rows"),
        )
    )
