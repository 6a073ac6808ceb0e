"""Stored copies of the raw sources, into which each CSV delivery is merged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, struct, when

from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.sieve import count_row_occurrences
from seatwise.session import checkpoint
from seatwise.sources.deliveries import LoadedDelivery
from seatwise.sources.schemas import TEXT, Source
from seatwise.sources.tables import KeyedTable


class MergeResult(NamedTuple):
    """Metrics from merging one delivery. ``inserted``, ``updated`` and ``unchanged`` count distinct ids."""

    stored_rows: int
    delivered_rows: int
    set_aside_rows: int
    inserted: int
    updated: int
    unchanged: int
    final_rows: int


class SourceTable:
    """A stored source table with one row per id."""

    def __init__(self, spark: SparkSession, output_dir: str, source: Source):
        self.source = source
        self.table = KeyedTable(
            spark, f"{output_dir}/merged_{source.name}", [source.id_column]
        )
        self.delivery = LoadedDelivery(spark, output_dir, source)

    def seed(self, df: DataFrame, *, overwrite: bool = False) -> SourceTable:
        """Write ``df`` without exact duplicates if the table does not exist yet or ``overwrite`` is set."""
        if overwrite or not self.table.exists:
            self.table.replace_unsorted(
                count_row_occurrences(
                    self.source.conform(df), self.source.id_column
                ).drop("count")
            )
        return self

    def read(self) -> DataFrame:
        """Return the source's raw rows, ready for ``Warehouse.from_frames``."""
        return self.table.read()

    def merge(self, lines_df: DataFrame) -> MergeResult:
        """Upsert a delivery by id in a single commit.

        Duplicate ids resolve to the last line. Malformed lines and lines without an id go
        to the delivery's quarantine. Only changed rows are written, and nothing is deleted.
        """
        key = self.source.id_column
        self.delivery.load(lines_df, require_id=True)
        accepted_df = self.delivery.accepted()
        latest_df = get_latest_per_key(accepted_df, [key], ["line_id"])
        existing_df = self.table.rows_for(accepted_df).select(
            key, self._comparable().alias("stored")
        )
        change_type = (
            when(isnull("stored"), "inserted")
            .when(col("stored") == self._comparable(), "unchanged")
            .otherwise("updated")
        )
        classified_df = checkpoint(
            latest_df.join(existing_df, key, "left").select(
                *self.source.columns, change_type.alias("effect")
            )
        )

        metrics_df = (
            classified_df.select("effect")
            .union(self.delivery.lines().select(lit("delivered_rows")))
            .union(self.delivery.quarantine().select(lit("set_aside_rows")))
        )
        counts = dict.fromkeys(MergeResult._fields, 0) | dict(
            metrics_df.groupBy("effect").count().collect()
        )
        # Each merge records the row count. A seed is a single write, so Parquet can count it without a scan.
        stored_rows = self.table.current.note.get("rows") or self.read().count()
        final_rows = stored_rows + counts["inserted"]
        if counts["inserted"] or counts["updated"]:
            self.table.upsert(
                classified_df.filter(col("effect") != "unchanged").drop("effect"),
                note={"rows": final_rows},
            )
        return MergeResult(
            **counts | {"stored_rows": stored_rows, "final_rows": final_rows}
        )

    def _comparable(self) -> Column:
        """Build a struct for row comparison. Empty strings become null, since a delivery cannot distinguish them."""
        columns = [
            (
                nullif(field.name, lit("")).alias(field.name)
                if field.dataType == TEXT
                else field.name
            )
            for field in self.source.schema
        ]
        return struct(*columns)
