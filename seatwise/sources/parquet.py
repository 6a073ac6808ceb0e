"""Read Parquet sources, one ``<name>.parquet`` file or directory each under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.schemas import Source


def parquet_path(data_dir: str, source: Source) -> str:
    """Return the Parquet path of ``source`` under ``data_dir``."""
    return f"{data_dir}/{source.name}.parquet"


def read_parquet(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read ``source`` with its declared schema."""
    return spark.read.schema(source.schema).parquet(parquet_path(data_dir, source))
