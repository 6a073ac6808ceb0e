"""Registry of built-in jobs by name, for the CLI and other launchers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from seatwise.analytics import queries as analytics
from seatwise.incremental import queries as incremental
from seatwise.learning import queries as learning
from seatwise.models import measures
from seatwise.models import queries as models
from seatwise.plans import queries as plans
from seatwise.plans.stored import StoredWarehouse
from seatwise.quality import queries as quality
from seatwise.sources import queries as sources
from seatwise.sources.tables import Table
from seatwise.streaming import queries as streaming


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _discover_jobs(
    models,
    measures,
    plans,
    sources,
    quality,
    analytics,
    incremental,
    streaming,
    learning,
)
# Read-only jobs, which can run against a built warehouse.
WAREHOUSE_QUERY_JOBS = _discover_jobs(measures, quality, analytics, learning)


def call_job(name: str, spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Call a job, passing only the ``kwargs`` that its signature accepts."""
    job_params = inspect.signature(JOBS[name]).parameters
    return JOBS[name](
        spark,
        data_dir,
        **{key: value for key, value in kwargs.items() if key in job_params},
    )


def run_job(
    spark: SparkSession, name: str, warehouse_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run a check, analysis or model on a built warehouse, with the settings that it was built with.

    The whole result replaces the table ``name`` in ``results_dir``, by default the warehouse's folder
    ``results``, and is returned from there. Marts are only read. If one that the job needs is missing
    or unfinished, ``TableNotBuilt`` names it.
    """
    if name not in WAREHOUSE_QUERY_JOBS:
        raise ValueError(f"{name} is not a check, analysis or model")
    base_dir = results_dir or f"{warehouse_dir}/results"
    settings = StoredWarehouse(spark, warehouse_dir).settings
    table = Table(spark, f"{base_dir}/{name}")
    table.replace(
        call_job(
            name,
            spark,
            warehouse_dir,
            settings=settings,
            output_dir=f"{base_dir}/{name}_workings",
        )
    )
    return table.read()
