"""Data skew detection: find hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, when

HOT_KEY_ROWS_SETTING = "spark.seatwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected sample size for a key at the threshold, enough to estimate its row count to within about 5%.
SAMPLED_ROWS_PER_TASK = 400
# Caps the number of hot keys tracked. Beyond this, there are enough keys for hashing to distribute them evenly.
MAX_HOT_KEYS = 100_000


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of ``keys``, and the number of tasks to allocate to each.

    Marking a key as hot only affects where its rows are processed, never the result.
    """

    keys: tuple[str, ...]
    tasks_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by eagerly scanning the key columns of ``df``, shuffling only a small sample's counts.

        A key is hot if it has more than ``spark.seatwise.hotKeyRows`` rows. It is allocated enough
        tasks for each to process at most roughly that many, regardless of table size.
        """
        rows_per_task = max(
            int(
                df.sparkSession.conf.get(
                    HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
                )
            ),
            1,
        )
        fraction = min(SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        estimates_df = sample_df.groupBy(expr(_key_hash(keys))).agg(
            (F.count("*") / (fraction * rows_per_task)).alias("tasks")
        )
        hot_estimates = (
            estimates_df.filter("tasks > 1").orderBy(desc("tasks")).head(MAX_HOT_KEYS)
        )
        return cls(
            tuple(keys),
            {
                key_hash: 2 ** math.ceil(math.log2(num_tasks))
                for key_hash, num_tasks in hot_estimates
            },
        )

    def narrowed(self, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot values of ``keys``, a superset of ``self.keys``. Skips the scan if this instance has none."""
        return HotKeys.of(df, keys) if self.found else HotKeys(tuple(keys))

    @property
    def found(self) -> bool:
        """Whether any key is hot."""
        return bool(self.tasks_by_hash)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot; never null."""
        return self._is_among(self.tasks_by_hash) if self.found else lit(False)

    def tasks(self) -> Column:
        """Return the number of tasks to distribute a row's key across, always a power of two."""
        tasks_expr = lit(1)
        for count in sorted(set(self.tasks_by_hash.values())):
            hashes = [
                key_hash
                for key_hash, num_tasks in self.tasks_by_hash.items()
                if num_tasks == count
            ]
            tasks_expr = when(self._is_among(hashes), count).otherwise(tasks_expr)
        return tasks_expr

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
        )
