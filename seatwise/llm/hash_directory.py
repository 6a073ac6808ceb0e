"""The directory of an extendible hash table, which maps the leading bits of a key to a bucket."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

# Keys are non-negative 64-bit integers.
KEY_BITS = 63


@dataclass(frozen=True)
class HashDirectory:
    """A directory with one slot per ``depth``-bit key prefix, each storing the local depth of its bucket.

    A bucket of local depth ``d`` holds all keys with the same ``d``-bit prefix, so it covers a contiguous
    range of slots. Buckets are numbered in key order.
    """

    local_depths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))

    @property
    def depth(self) -> int:
        """The global depth: the directory has ``2 ** depth`` slots."""
        return len(self.local_depths).bit_length() - 1

    @property
    def bucket_count(self) -> int:
        """The number of buckets."""
        return int(self._bucket_of_slot[-1]) + 1

    @cached_property
    def _bucket_of_slot(self) -> np.ndarray:
        slots_per_bucket = 1 << (self.depth - self.local_depths.astype(np.int64))
        return (
            np.cumsum(
                np.arange(len(self.local_depths)) % slots_per_bucket == 0,
                dtype=np.int32,
            )
            - 1
        )

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each key."""
        return self._bucket_of_slot[keys >> (KEY_BITS - self.depth)]

    def split_overfull(self, histogram: np.ndarray, capacity: int) -> HashDirectory:
        """Split buckets until none exceeds ``capacity``, doubling the directory as needed.

        ``histogram`` gives the total size per key prefix, for a fixed prefix length of at least ``depth``.
        A bucket that covers a single prefix cannot be split further and is allowed to overflow.
        """
        max_depth = len(histogram).bit_length() - 1
        cum_sizes = np.concatenate([[0], np.cumsum(histogram)])
        depth = self.depth
        local_depths = self.local_depths.astype(np.int64)
        while True:
            num_bins = 1 << (max_depth - local_depths)
            starts = (np.arange(len(local_depths)) >> (depth - local_depths)) * num_bins
            is_overfull = (
                cum_sizes[starts + num_bins] - cum_sizes[starts] > capacity
            ) & (local_depths < max_depth)
            if not is_overfull.any():
                return HashDirectory(local_depths.astype(np.uint8))
            local_depths = local_depths + is_overfull
            if local_depths.max() > depth:
                depth = depth + 1
                local_depths = np.repeat(local_depths, 2)
