"""Split the raw sources into valid rows, which pass every staging check, and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from seatwise.models.staging import STANDARDIZATION_RULES
from seatwise.operators.joins import salted_lookup_join, union_all
from seatwise.operators.sieve import count_row_occurrences
from seatwise.operators.skew import HotKeys
from seatwise.plans.relations import STAGING_BY_SOURCE
from seatwise.plans.warehouse import Warehouse
from seatwise.quality.suite import CHECKS, AcceptedValues, KnownCompany, NotNull, Unique
from seatwise.session import run_concurrently
from seatwise.sources.schemas import CUSTOMERS, EXTRACTS, Source
from seatwise.sources.tables import Table


def validate_customers(customers_df: DataFrame) -> DataFrame:
    """Validate the raw customer snapshot, adding ``reasons``, ``removed_rows`` and ``is_kept``."""
    return _with_reject_reasons(
        customers_df,
        CUSTOMERS,
        lit(1),
        {AcceptedValues.name: _has_unaccepted_value(CUSTOMERS)},
    )


def validate_event_log(
    df: DataFrame, source: Source, valid_customers_df: DataFrame
) -> DataFrame:
    """Validate each distinct row of a raw event log, adding ``reasons``, ``removed_rows`` and ``is_kept``.

    Rows that share an id are exact duplicates, so they are counted and validated once. If they fail
    only the uniqueness check, one is retained and the rest are rejected.
    """
    hot_keys = HotKeys.of(df, ["company_id"])
    known_companies_df = valid_customers_df.select(
        "company_id", lit(True).alias("is_known")
    )
    counts_df = count_row_occurrences(df.select(*source.columns), source.id_column)
    joined_df = salted_lookup_join(
        counts_df,
        known_companies_df,
        "company_id",
        "left",
        spread_by=source.id_column,
        hot=hot_keys,
    )
    reject_rules = {
        AcceptedValues.name: _has_unaccepted_value(source),
        NotNull.name: isnull("company_id"),
        KnownCompany.name: isnotnull("company_id") & isnull("is_known"),
    }
    return _with_reject_reasons(joined_df, source, col("count"), reject_rules)


class Quarantine:
    """Stores each of the three sources partitioned into valid and rejected rows, preserving raw values."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._tables = {
            source: Table(
                spark,
                f"{output_dir}/screened_{source.name}",
                partition_by="outcome",
                regroup=False,
            )
            for source in EXTRACTS
        }

    def screen(self, warehouse: Warehouse) -> Quarantine:
        """Validate the warehouse's raw sources and write the results, overwriting any previous ones."""
        customers_df = validate_customers(warehouse.raw(CUSTOMERS))
        valid_customers_df = customers_df.filter("is_kept")

        def validate_and_write(source: Source) -> None:
            df = (
                customers_df
                if source == CUSTOMERS
                else validate_event_log(
                    warehouse.raw(source), source, valid_customers_df
                )
            )
            # A duplicated row that is otherwise valid is written to both partitions.
            outcomes = array(
                when(col("is_kept"), "kept"), when(col("removed_rows") > 0, "removed")
            )
            routed_df = df.withColumn("outcome", explode(outcomes)).filter(
                isnotnull("outcome")
            )
            self._tables[source].replace(routed_df.drop("is_kept"))

        run_concurrently(self.spark, validate_and_write, EXTRACTS)
        return self

    def kept(self) -> dict[str, DataFrame]:
        """Return the valid rows keyed by source name, ready for ``Warehouse.from_frames``."""
        return {
            source.name: table.read(["kept"]).select(*source.columns)
            for source, table in self._tables.items()
        }

    def removed(self, source: Source) -> DataFrame:
        """Return each distinct rejected row with its ``reasons`` and the number of occurrences removed."""
        return self._tables[source].read(["removed"]).drop("outcome")

    def summary(self) -> DataFrame:
        """Return one row per source and id with at least one rejected row."""
        return union_all(
            self.removed(source).select(
                lit(source.name).alias("source_name"),
                col(source.id_column).alias("row_id"),
                "reasons",
                "removed_rows",
            )
            for source in EXTRACTS
        )


def _has_unaccepted_value(source: Source) -> Column:
    is_invalid = lit(False)
    for check in CHECKS:
        if (
            isinstance(check, AcceptedValues)
            and check.relation == STAGING_BY_SOURCE[source.name]
        ):
            cleaned_value = STANDARDIZATION_RULES[source.name][check.column](
                col(check.column)
            )
            is_invalid |= ~cleaned_value.isin(*check.accepted)
    return is_invalid


def _with_reject_reasons(
    df: DataFrame,
    source: Source,
    occurrences: Column,
    reject_rules: Mapping[str, Column],
) -> DataFrame:
    reasons = [when(condition, name) for name, condition in reject_rules.items()]
    is_valid = coalesce(*reasons).isNull()
    return df.select(
        *source.columns,
        concat_ws(",", *reasons, when(occurrences > 1, Unique.name)).alias("reasons"),
        (occurrences - is_valid.cast("long")).alias("removed_rows"),
        is_valid.alias("is_kept"),
    )
