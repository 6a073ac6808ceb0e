"""Row hashes and table checksums for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so each column's null indicator is hashed too."""
    return xxhash64(*columns, *map(isnull, columns))


def hash_sum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the exact sum of the row hashes."""
    return F.sum(row_hash(columns).cast("decimal(20)"))


def compute_checksum(df: DataFrame) -> str:
    """Return a checksum that is sensitive to duplicates but not to row order. Scans ``df`` eagerly."""
    return ":".join(map(str, df.agg(count("*"), hash_sum(df.columns)).first()))
