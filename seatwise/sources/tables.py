"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old data before the new data is durable. Instead,
each write goes to its own folder, and a small commit record then lists the folders that make up
the table::

    <table>/write=0000000002-1f3a9c0b/usage_month=2026-06-01/part-....parquet
    <table>/_commits/0000000002.json

A job that fails before committing leaves the table unchanged. Files are never deleted, so
concurrent reads are safe; ``superseded_folders`` lists what a retention job can remove. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seatwise.operators.digests import compute_checksum
from seatwise.operators.joins import null_safe_join
from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.sieve import BloomFilter, bloom_anti_join
from seatwise.sources.files import Folder, Journal

# A partition value as a string, or None for the null partition.
Partition = str | None

# Data spread over more writes than this is compacted before the next batch is added.
MAX_WRITES_BEFORE_COMPACTION = 16
# A keyed table is fully rewritten only when its ratio of delta rows to base rows reaches this value.
COMPACTION_THRESHOLD = 0.25
# For keyed tables below this size, a full scan and join is faster than pruning or Bloom filtering.
BYTES_WORTH_PRUNING = 32 << 20
MAX_IN_LIST_VALUES = 64

_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotBuiltError(LookupError):
    """Raised when a table is read before its first commit."""


class BatchMismatchError(ValueError):
    """Raised when a committed batch ID is reused with different data."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table."""

    version: int
    schema: dict
    folders: list[str]
    added: list[str]
    last_batch: int | None
    note: dict


class Table:
    """A versioned Parquet table, optionally partitioned by one low-cardinality column, such as a month.

    By default, rows are rebalanced by partition before a write, which produces well-sized files while
    spreading large partitions over many tasks. Pass ``regroup=False`` to skip this shuffle when it is
    not worth the cost: with only two or three partitions, or input that has just been shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        regroup: bool = True,
        **write_options,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._regroup = regroup
        self._write_options = {"compression": "zstd", **write_options}
        self._folder = Folder(spark, path)
        self._commits = Journal(spark, f"{self.path}/_commits")
        version = self._commits.last_number()
        self.current = self.commit_at(version) if version else None

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def qualified_path(self) -> str:
        return self._folder.qualified_path

    @property
    def exists(self) -> bool:
        return self.current is not None

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is already committed. Assumes batch IDs increase monotonically."""
        return (
            self.exists
            and self.current.last_batch is not None
            and batch <= self.current.last_batch
        )

    def is_replay(self, batch: int) -> bool:
        """Return whether a stream is replaying the last committed batch. Spark replays it with the same rows."""
        if self.has_batch(batch + 1):
            raise BatchMismatchError(
                f"{self.path} is past batch {batch}, so its stream has lost its checkpoint"
            )
        return self.has_batch(batch)

    def commit_at(self, version: int) -> Commit:
        """Return the commit for ``version``."""
        return Commit(**self._commits.read(version))

    def commit_of(self, batch: int) -> Commit:
        """Return the commit that applied ``batch``."""
        candidate = None
        for version in range(self._require().version, 0, -1):
            commit = self.commit_at(version)
            if commit.last_batch is None or commit.last_batch < batch:
                break
            candidate = commit
        if candidate is None or candidate.last_batch != batch:
            raise LookupError(f"batch {batch} was never applied to {self.path}")
        return candidate

    def folders_before(self, commit: Commit) -> list[str]:
        """Return the folders of the table version preceding ``commit``."""
        return self.commit_at(commit.version - 1).folders if commit.version > 1 else []

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        folders = self._require().folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self.read_folders(folders)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the folders listed in a commit's ``folders`` or ``added`` field."""
        return self._scan(folders).drop(_WRITE)

    def as_sql(self) -> str:
        """Return a SQL query over the current version's files that can run in any session."""
        columns = self.read().dtypes
        filters = defaultdict(list)
        for folder in self.current.folders:
            value = _parse_partition_value(folder)
            expr = (
                f"{self.partition_by} IS NULL"
                if value is None
                else f"string({self.partition_by}) = '{value}'"
            )
            filters[folder.partition("/")[0]].append(
                expr if self.partition_by else "true"
            )
        scans = [
            f"parquet.`{self.qualified_path}/{name}` WHERE {' OR '.join(exprs)}"
            for name, exprs in filters.items()
        ]
        empty_relation = f"(SELECT {', '.join(f'NULL AS {column}' for column, _ in columns)} WHERE false)"
        projection = ", ".join(
            f"CAST({column} AS {dtype}) AS {column}" for column, dtype in columns
        )
        return " UNION ALL ".join(
            f"SELECT {projection} FROM {scan}" for scan in scans or [empty_relation]
        )

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return (
            set(map(_parse_partition_value, self.current.folders))
            if self.exists
            else set()
        )

    def count_by_partition(self, rows: DataFrame) -> dict[Partition, int]:
        """Return the row count for each partition value present in ``rows``."""
        counts = rows.groupBy(self.partition_by).count()
        return dict(
            counts.select(col(self.partition_by).cast("string"), "count").collect()
        )

    def belongs_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows whose partition value is in ``partitions``."""
        dtype = StructType.fromJson(self._require().schema)[self.partition_by].dataType
        column = col(self.partition_by)
        predicate = column.isin(
            [
                lit(partition).cast(dtype)
                for partition in partitions
                if partition is not None
            ]
        )
        return predicate | column.isNull() if None in partitions else predicate

    def replace(
        self, rows: DataFrame, batch: int | None = None, note: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, [], batch, note)

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        note: dict | None = None,
        replacing: Collection[Partition] = (),
    ) -> None:
        """Append ``rows``, dropping the existing data of the ``replacing`` partitions in the same commit."""
        folders = self.current.folders if self.exists else []
        self._commit(
            rows,
            [
                folder
                for folder in folders
                if _parse_partition_value(folder) not in replacing
            ],
            batch,
            note,
        )

    def rewind(self, batch: int) -> None:
        """Roll back ``batch`` and all later batches, if committed. The prior version's folders must still exist."""
        if not self.has_batch(batch):
            return
        version = self.commit_of(batch).version - 1
        target = (
            self.commit_at(version)
            if version
            else Commit(0, self.current.schema, [], [], None, {})
        )
        if not all(map(self._folder.has, target.folders)):
            raise TableNotBuiltError(
                f"{self.path} as it stood before batch {batch} is no longer retained"
            )
        self._publish(
            Commit(
                self._next_version(),
                target.schema,
                target.folders,
                [],
                target.last_batch,
                target.note,
            )
        )

    def compact(self, among: Collection[Partition] | None = None) -> None:
        """Compact partitions fragmented by many appends, optionally limited to those in ``among``."""
        write_counts = Counter(
            map(_parse_partition_value, self.current.folders if self.exists else [])
        )
        fragmented = {
            partition
            for partition, count in write_counts.items()
            if count > MAX_WRITES_BEFORE_COMPACTION
        }
        if among is not None:
            fragmented.intersection_update(among)
        if fragmented:
            self.append(self.read(fragmented), replacing=fragmented)

    def write_files(self, rows: DataFrame) -> list[str]:
        """Stage ``rows`` in new folders, which are invisible to readers until committed."""
        name = f"{_WRITE}={self._next_version():010d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by is None:
            rows.write.options(**self._write_options).parquet(f"{self.path}/{name}")
            return [name]
        output_df = rows.hint("rebalance", self.partition_by) if self._regroup else rows
        output_df.write.options(**self._write_options).partitionBy(
            self.partition_by
        ).parquet(f"{self.path}/{name}")
        return [
            f"{name}/{part}"
            for part in self._folder.names_in(name)
            if part.startswith(f"{self.partition_by}=")
        ]

    def superseded_folders(self) -> list[str]:
        """Return the paths of old or orphaned writes that the current version does not reference."""
        if not self.exists:
            return []
        active, unused = set(self.current.folders), []
        for write_dir in self._folder.names_in():
            if (
                not f"{_WRITE}=" < write_dir < f"{_WRITE}={self._next_version():010d}"
                or write_dir in active
            ):
                continue
            subdirs = [
                f"{write_dir}/{name}"
                for name in self._folder.names_in(write_dir)
                if "=" in name
            ]
            unused += (
                [path for path in subdirs if path not in active]
                if active.intersection(subdirs)
                else [write_dir]
            )
        return [f"{self.path}/{folder}" for folder in unused]

    def _require(self) -> Commit:
        if not self.exists:
            raise TableNotBuiltError(f"no finished table at {self.path}")
        return self.current

    def _next_version(self) -> int:
        return self.current.version + 1 if self.exists else 1

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._require().schema).add(_WRITE, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        df = df if self.partition_by is None else df.select(*schema.names)
        return df if folders else df.filter(lit(False))

    def _commit(
        self,
        rows: DataFrame,
        kept: list[str],
        batch: int | None = None,
        note: dict | None = None,
    ) -> None:
        if batch is not None and self.has_batch(batch):
            if compute_checksum(rows) != compute_checksum(
                self._scan(self.commit_of(batch).added).select(rows.columns)
            ):
                raise BatchMismatchError(
                    f"batch {batch} of {self.path} held other rows; give these a new number"
                )
            return
        if batch is None and self.exists:
            batch = self.current.last_batch
        added = self.write_files(rows)
        self._publish(
            Commit(
                self._next_version(),
                rows.schema.jsonValue(),
                kept + added,
                added,
                batch,
                note or {},
            )
        )

    def _publish(self, commit: Commit) -> None:
        self._commits.add(commit.version, asdict(commit))
        self.current = commit


class KeyedTable(Table):
    """A merge-on-read table with one row per key, for upserts that are small relative to the table.

    An upsert writes only the changed rows as a delta, which supersedes older rows with the same keys.
    Deltas are periodically compacted into one write, or merged into a new base once they reach
    ``COMPACTION_THRESHOLD``. Key matching is null-safe.

    Files are sorted by key, so a lookup reads only the Parquet pages that contain the requested values
    of the first key. Put the key with the narrowest range per batch first, such as a period.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        base = super().read_folders(folders[:1])
        if len(folders) < 2:
            return base
        deltas = self._scan(folders[1:])
        latest = (
            deltas
            if len(folders) == 2
            else get_latest_per_key(deltas, self.keys, [_WRITE])
        )
        if self._is_large(folders):
            unchanged = bloom_anti_join(base, deltas, self.keys)
        else:
            unchanged = null_safe_join(
                base, deltas.select(*self.keys), self.keys, "left_anti"
            )
        return unchanged.unionByName(latest.drop(_WRITE))

    def write_files(self, rows: DataFrame) -> list[str]:
        return super().write_files(rows.sortWithinPartitions(*self.keys))

    def replace_unsorted(self, rows: DataFrame) -> None:
        """Overwrite the table without sorting ``rows``. Suitable for logs with mostly increasing IDs."""
        added = super().write_files(rows)
        self._publish(
            Commit(
                self._next_version(), rows.schema.jsonValue(), added, added, None, {}
            )
        )

    def rows_for(self, lookup: DataFrame) -> DataFrame:
        """Return the stored rows that match ``lookup`` on the key columns it contains."""
        folders = self._require().folders
        keys = [key for key in self.keys if key in lookup.columns]
        stored = self._scan(folders)
        if self.keys[0] in keys and self._is_large(folders):
            stored = BloomFilter.of(lookup, keys).passing(
                stored.filter(_build_pushdown_filter(lookup, self.keys[0]))
            )
        versions = null_safe_join(
            stored, lookup.select(*keys).distinct(), keys, "left_semi"
        )
        return (
            versions
            if len(folders) < 2
            else get_latest_per_key(versions, self.keys, [_WRITE])
        ).drop(_WRITE)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows for the same keys, for the caller to merge before an upsert."""
        return (
            rows.unionByName(self.rows_for(rows).select(*rows.columns))
            if self.exists
            else rows
        )

    def upsert(
        self, rows: DataFrame, batch: int | None = None, note: dict | None = None
    ) -> None:
        """Insert or replace ``rows``, which must be unique by key."""
        is_new_batch = batch is None or not self.has_batch(batch)
        if (
            is_new_batch
            and self.exists
            and len(self.current.folders) > MAX_WRITES_BEFORE_COMPACTION
        ):
            self._fold_changes()
        self.append(rows, batch, note)

    def _is_large(self, folders: Sequence[str]) -> bool:
        return sum(map(self._folder.bytes_in, folders)) > BYTES_WORTH_PRUNING

    def _fold_changes(self) -> None:
        base_folders = self.current.folders[:1]
        delta_folders = self.current.folders[1:]
        if (
            self._scan(delta_folders).count()
            < COMPACTION_THRESHOLD * self._scan(base_folders).count()
        ):
            self._commit(
                self.read_folders(delta_folders),
                kept=base_folders,
                note=self.current.note,
            )
        else:
            self.replace(
                self.read().repartitionByRange(*self.keys), note=self.current.note
            )


def _build_pushdown_filter(rows: DataFrame, column_name: str) -> Column:
    """Build a Parquet pushdown predicate covering ``rows``: exact values if few, otherwise a min/max range."""
    column = col(column_name)
    distinct_values = (
        rows.select(column).dropna().distinct().head(MAX_IN_LIST_VALUES + 1)
    )
    if len(distinct_values) > MAX_IN_LIST_VALUES:
        return column.isNull() | column.between(
            *rows.agg(F.min(column), F.max(column)).first()
        )
    return reduce(
        or_, (column == value for (value,) in distinct_values), column.isNull()
    )


def _parse_partition_value(folder: str) -> Partition:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)
