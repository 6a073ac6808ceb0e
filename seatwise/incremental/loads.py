"""Idempotent batch loading, using checksums to distinguish a replay from a reused batch number."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seatwise.operators.digests import compute_checksum
from seatwise.sources.tables import BatchMismatchError, Table


class IncrementalTables(ABC):
    """Base class for tables loaded in batches with increasing numbers. Each batch is stored with its checksum."""

    @property
    @abstractmethod
    def _tables(self) -> Sequence[Table]:
        """The tables, in commit order."""

    @abstractmethod
    def _merge(self, df: DataFrame, batch: int, metadata: dict) -> None:
        """Apply any uncommitted parts of the batch, storing ``metadata`` with the first table's commit."""

    def _note(self, df: DataFrame) -> dict:
        """Return commit metadata covering everything that determines the batch's effect on the tables."""
        return {"digest": compute_checksum(df)}

    def apply(self, df: DataFrame, batch: int) -> None:
        """Merge one batch idempotently. Raise ``BatchMismatchError`` if its number was used for different rows."""
        metadata = self._note(df)
        if self._differs(batch, {"digest": metadata["digest"]}):
            raise BatchMismatchError(
                f"batch {batch} of {self._tables[0].path} held other rows; give these a new number"
            )
        self._merge(df, batch, metadata)

    def catch_up(self, batches: Mapping[int, DataFrame]) -> None:
        """Update the tables to match a full rebuild from ``batches``.

        Batches that are already committed are skipped. At the first changed batch, the tables are
        rolled back to their state before it, then that batch and all later ones are reapplied.
        """
        if self._tables[0].has_batch(max(batches) + 1):
            raise ValueError(f"{self._tables[0].path} holds later loads than these")
        for batch, df in sorted(batches.items()):
            metadata = self._note(df)
            if self._differs(batch, metadata):
                for table in reversed(self._tables):
                    table.rewind(batch)
            self._merge(df, batch, metadata)

    def _differs(self, batch: int, metadata: dict) -> bool:
        first_table = self._tables[0]
        return (
            first_table.has_batch(batch)
            and not metadata.items() <= first_table.commit_of(batch).note.items()
        )
