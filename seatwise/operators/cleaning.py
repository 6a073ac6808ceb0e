"""Table-level cleaning: category standardization, currency conversion and duplicate flagging."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from seatwise.operators.ordered import with_row_number
from seatwise.operators.skew import HotKeys


@dataclass(frozen=True)
class StandardizationRule:
    """A formatting rule for a categorical column.

    ``usual`` lists common values that are already standardized. They cover nearly all rows, and
    passing them through costs a third as much as trimming them and normalizing their case.
    """

    style: Callable[[Column], Column]
    usual: tuple[str, ...] = ()

    def __call__(self, text: Column) -> Column:
        if not self.usual:
            return self.style(text)
        return when(text.isin(*self.usual), text).otherwise(self.style(text))


def standardize(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column named in ``rules`` with the result of applying its rule."""
    return df.withColumns({name: rule(col(name)) for name, rule in rules.items()})


def with_gbp_amounts(
    df: DataFrame,
    amount_columns: Sequence[str],
    rates: Mapping[str, Decimal],
    currency_column: str = "currency",
) -> DataFrame:
    """Add ``<amount>_gbp`` for each amount, to two decimal places. Currencies without a rate are treated as GBP."""

    def convert_to_gbp(name: str) -> Column:
        amount = gbp_amount = col(name)
        for code, rate in rates.items():
            converted = F.round(amount * rate, 2).cast(df.schema[name].dataType)
            gbp_amount = when(col(currency_column) == code, converted).otherwise(
                gbp_amount
            )
        return gbp_amount

    return df.withColumns(
        {f"{name}_gbp": convert_to_gbp(name) for name in amount_columns}
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Number each key's rows by ``order``, nulls last, and flag all but the first as probable duplicates."""
    numbered_df = with_row_number(
        df, keys, [asc_nulls_last(name) for name in order], "event_instance_number", hot
    )
    return numbered_df.withColumn(
        "is_probable_duplicate", col("event_instance_number") > 1
    )
