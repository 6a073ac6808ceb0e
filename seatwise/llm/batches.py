"""Utilities for processing Arrow batches of text in Python workers, a few megabytes at a time."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from seatwise.session import new_run_dir
from seatwise.sources.files import Folder

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package through shared storage so executors can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).resolve().parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, new_run_dir(spark, "library"))
        folder.create_bytes("seatwise-modules.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.qualified_path}/seatwise-modules.zip")
        _shipped_apps.add(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    spark: SparkSession,
    text_col: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to a binary text column as an Arrow UDF, broadcasting it with any model it references."""
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def compute_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(batch[row_slice]) for row_slice in iter_slices(batch)]
        )

    return arrow_udf(compute_in_slices, return_type)(text_col)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in ``texts`` and the value offsets, rebased to 0."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a Python list; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more row slices of about ``slice_bytes`` each, without splitting any text."""
    slice_ids = flatten(texts)[1][:-1] // slice_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def split_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII letters."""
    return (data | 0x20) - ord("a") < 26


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, also_before: bytes = b""
) -> np.ndarray:
    """Return ``offsets`` plus the positions where ASCII whitespace follows a known non-whitespace character.

    Also adds a boundary before any ASCII punctuation in ``also_before`` that follows a Latin-1 letter.
    """
    is_non_space = data > 0x20
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        is_non_space[1:] &= (data[:-1] != byte) | (data[1:] < 0x80)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (next_bytes == 0x20) | ((next_bytes >= 0x09) & (next_bytes <= 0x0D))
    )
    if also_before:
        is_letter_end = is_letter(data)
        # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
        is_letter_end[1:] |= (
            (prev_bytes == 0xC3) & (next_bytes != 0x97) & (next_bytes != 0xB7)
        )
        candidates = (
            np.flatnonzero(
                is_letter_end[:-1] & ~is_letter_end[1:] & (next_bytes > 0x20)
            )
            + 1
        )
        is_boundary[candidates[np.isin(data[candidates], list(also_before))]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def rewrite_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    rewrite: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split the texts at ``boundaries``, rewrite each distinct segment once and reassemble them."""
    segments = unflatten(data, boundaries).dictionary_encode()
    new_data, new_boundaries = flatten(
        rewrite(segments.dictionary).take(segments.indices)
    )
    return unflatten(new_data, new_boundaries[np.searchsorted(boundaries, offsets)])


class SegmentCache(dict):
    """Cache of ``compute`` results keyed by text segment, limited to about ``max_bytes``."""

    ENTRY_BYTES = 130

    def __init__(self, compute: Callable[[bytes], bytes], max_bytes: int = 128 << 20):
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, segment: bytes) -> bytes:
        result = self[segment] = self._compute(segment)
        self._bytes += self.ENTRY_BYTES + len(segment) + len(result)
        return result

    def _results(self, segments: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self.__getitem__, to_bytes_list(segments))), pa.large_binary()
        )

    def __call__(self, segments: pa.Array) -> pa.Array:
        results = self._results(segments)
        if self._bytes > self._max_bytes:
            # Frequent segments tend to be cached early, so evict the newest entries first.
            while self._bytes > 0.8 * self._max_bytes:
                segment, result = self.popitem()
                self._bytes -= self.ENTRY_BYTES + len(segment) + len(result)
        return results


class BatchSegmentCache(SegmentCache):
    """Segment cache that passes all misses to ``compute`` as one array. Input segments must be distinct."""

    def _results(self, segments: pa.Array) -> pa.Array:
        cached = pa.array(
            list(map(self.get, to_bytes_list(segments))), pa.large_binary()
        )
        if not cached.null_count:
            return cached
        misses = segments.filter(cached.is_null())
        computed = self._compute(misses)
        self.update(zip(to_bytes_list(misses), to_bytes_list(computed)))
        self._bytes += (
            self.ENTRY_BYTES * len(misses)
            + len(flatten(misses)[0])
            + len(flatten(computed)[0])
        )
        return pc.replace_with_mask(cached, cached.is_null(), computed)
