"""Shared streaming components: file sources, running aggregates and the base job class."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from seatwise.session import run_concurrently
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.files import Journal
from seatwise.sources.parquet import parquet_path, read_parquet
from seatwise.sources.schemas import Source
from seatwise.sources.tables import KeyedTable, Table

# An aggregate function that can merge its own partial results, paired with its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column | str]

MAX_FILES_PER_BATCH = 4096
TARGET_ROWS_PER_TASK = 40_000


def read_stream(
    spark: SparkSession,
    path: str,
    source: Source,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the source's declared schema."""
    # By default Spark ignores files over a week older than the newest one, which would skip a restored backlog.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(source.schema).options(**options).parquet(path)


def replay(
    spark: SparkSession, data_dir: str, source: Source, work_dir: str, batches: int = 3
) -> DataFrame:
    """Stream a stored source for a backfill in ``batches`` micro-batches, or more if it is large.

    Source files are streamed in place. If there are fewer files than batches, the source is first
    split into more files under ``work_dir``.
    """
    df = read_parquet(spark, data_dir, source)
    path = parquet_path(data_dir, source)
    num_files = len(df.inputFiles())
    if num_files < batches:
        split_table = _split_into_files(
            df, f"{work_dir}/replayed_{source.name}", batches
        )
        path = f"{split_table.path}/{split_table.current.folders[0]}"
        num_files = len(split_table.read().inputFiles())

    files_per_batch = min(math.ceil(num_files / batches), MAX_FILES_PER_BATCH)
    while files_per_batch > 1 and math.ceil(num_files / files_per_batch) < batches:
        files_per_batch -= 1
    return read_stream(spark, path, source, max(1, files_per_batch))


def _split_into_files(df: DataFrame, path: str, batches: int) -> Table:
    """Copy a source into enough files for ``batches`` micro-batches. The files are reused on restart."""
    count, modified = df.agg(
        F.count("*"), unix_millis(F.max("_metadata.file_modification_time"))
    ).first()
    fingerprint = {"rows": count, "modified": modified}
    rows_per_batch = max(1, math.ceil(count / batches))
    num_tasks = min(
        math.ceil(rows_per_batch / TARGET_ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    split_table = Table(
        df.sparkSession, path, maxRecordsPerFile=math.ceil(rows_per_batch / num_tasks)
    )
    if not split_table.exists:
        split_table.replace(df, note=fingerprint)
    elif split_table.current.note != fingerprint:
        raise ValueError(
            f"the source has been rewritten since it was replayed into {path}; use a new folder"
        )
    return split_table


def upsert_running_aggregates(
    table: KeyedTable,
    df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    batch_id: int,
) -> None:
    """Merge ``df`` into the table's running aggregates, once per batch ID."""
    if table.is_replay(batch_id):
        return
    batch_aggs = df.groupBy(*table.keys).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    grouped = table.with_stored(batch_aggs).groupBy(*table.keys)
    table.upsert(
        grouped.agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())),
        batch_id,
    )


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``<output_dir>/<name>``.

    On restart, Spark replays the unfinished micro-batch. Every job's ``apply`` must be
    idempotent so that no rows are lost or double-counted.

    Only ``read`` uses ``as_of``, so the reporting date can advance between runs. The settings
    in ``fixed_settings`` affect persisted state and must not change across restarts.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[Source, ...]]
    fixed_settings: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.folder = f"{output_dir}/{self.name}"
        self.settings = settings

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one raw stream per entry in ``sources``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The default is ``availableNow``, which processes all available data and then stops.
        """
        self._require_same_settings()
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, data_dir: str) -> DataFrame:
        """Backfill the job from the Parquet sources in ``data_dir`` and return the stored result."""
        replay_source = partial(replay, self.spark, data_dir, work_dir=self.folder)
        self.start(
            *run_concurrently(self.spark, replay_source, self.sources)
        ).awaitTermination()
        return self.read()

    def _require_same_settings(self) -> None:
        journal = Journal(self.spark, f"{self.folder}/_settings")
        current_settings = {
            name: str(getattr(self.settings, name)) for name in self.fixed_settings
        }
        if not journal.last_number():
            journal.add(1, current_settings)
        elif journal.read(1) != current_settings:
            raise ValueError(
                f"{self.folder} has the settings {journal.read(1)}; use a new folder"
            )
