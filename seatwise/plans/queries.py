"""Build jobs over the Parquet sources in ``data_dir``. Each returns one row per relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from seatwise.functions.dates import month_end_of
from seatwise.operators.joins import union_all
from seatwise.plans.build import Build, open_build_journal
from seatwise.plans.relations import (
    INTERMEDIATE,
    MARTS,
    STAGING,
    list_relations_in_layers,
)
from seatwise.plans.warehouse import Warehouse
from seatwise.quality.quarantine import Quarantine
from seatwise.session import new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import EXTRACT_LINES


def published_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the nine staging and intermediate views, and return the row count of each."""
    warehouse = Warehouse.from_parquet(spark, data_dir, settings)
    return union_all(
        warehouse.publish(name).select(
            lit(name).alias("relation"), count("*").alias("row_count")
        )
        for name in list_relations_in_layers(STAGING, INTERMEDIATE)
    )


def materialized_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild only the marts layer, without checks, and return the row count of each mart."""
    build = Build.from_parquet(
        spark, data_dir, output_dir or new_run_dir(spark, "marts"), settings
    )
    return build.run([MARTS], checks=False).summary().select("relation", "row_count")


def gated_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build with quality gates, then quarantine invalid rows and rebuild from the valid ones.

    The first attempt shows which relations are blocked by invalid source rows, and the second which
    failures remain after quarantine. Use ``Build.run`` for a single attempt with a pass/fail result.
    """
    output_dir = output_dir or new_run_dir(spark, "gated_build")
    raw_warehouse = Warehouse.from_parquet(spark, data_dir, settings)
    first_result = Build(raw_warehouse, output_dir).run(gated=True)
    validated_warehouse = Warehouse.from_frames(
        Quarantine(spark, output_dir).screen(raw_warehouse).kept(), settings
    )
    second_result = Build(validated_warehouse, output_dir).run(gated=True)
    attempts_df = union_all(
        result.summary().withColumn("attempt", lit(attempt).cast("long"))
        for attempt, result in enumerate((first_result, second_result), start=1)
    )
    return attempts_df.select(
        "attempt", "relation", "status", "row_count", "failed_checks"
    )
