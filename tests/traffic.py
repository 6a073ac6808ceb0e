"""Helpers to measure a job's shuffle volume and generate enough synthetic data for meaningful measurements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.schemas import USAGE

NUM_COMPANIES = 200


def generate_raw_usage(spark: SparkSession, num_rows: int = 60_000) -> DataFrame:
    """Generate raw usage events for ``NUM_COMPANIES`` companies, spread over 360 days starting on 2025-01-01."""
    usage_df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS usage_id",
        f"id % {NUM_COMPANIES} AS company_id",
        "timestampadd(SECOND, pmod(hash(id), 360 * 86400), TIMESTAMP_NTZ '2025-01-01') AS usage_datetime",
        "pmod(hash(id, 1), 999) AS credit_amount",
        "'Cognitive' AS usage_category",
        "md5(string(id)) AS usage_subcategory",
        "1 AS user_count_in_event",
        "5 AS seat_count_at_time",
        "'Term' AS academic_period",
        "'web' AS source_system",
        "TIMESTAMP_NTZ '2026-01-01' AS created_at",
    )
    return USAGE.conform(usage_df)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle bytes written by all stages during the run."""

    def get_stages_by_id() -> dict:
        context = spark.sparkContext._jsc.sc()
        gateway = spark.sparkContext._gateway
        context.listenerBus().waitUntilEmpty()
        empty_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = context.statusStore().stageList(
            None, False, False, empty_quantiles, gateway.jvm.java.util.ArrayList()
        )
        return {
            stage.stageId(): stage for stage in map(stages.apply, range(stages.size()))
        }

    prior_stages = get_stages_by_id()
    job()
    return sum(
        stage.shuffleWriteBytes()
        for stage_id, stage in get_stages_by_id().items()
        if stage_id not in prior_stages
    )


def measure_shuffle_ratio(df: DataFrame, job: Callable[[], object]) -> float:
    """Return the ratio of the bytes shuffled by ``job`` to those of one full shuffle of ``df``."""
    baseline_job = (
        df.repartition(4, df.columns[0]).write.format("noop").mode("overwrite").save
    )
    return measure_shuffle_bytes(df.sparkSession, job) / measure_shuffle_bytes(
        df.sparkSession, baseline_job
    )
