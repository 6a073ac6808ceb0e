"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are recursively bisected into chunks, ignoring word boundaries. These leaf chunks are encoded
in separate tasks and then merged pairwise. Splitting can change the tokens near a boundary, so each
merge re-encodes a window across the boundary, doubling its size until it matches both sides exactly.
A short text is a single chunk and is encoded without a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, length, lit, xxhash64

from seatwise.llm.batches import Batches, split_batches, map_batches
from seatwise.llm.codec import ID_TYPE, Codec
from seatwise.llm.corpus import doc_id, to_utf8

INITIAL_WINDOW_CHARS = 64
# Exceeds the token length of any spurious split-pattern match that can start at a window edge.
MIN_MATCHING_TOKENS = 8


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame, codec: Codec, leaf_bytes: int = 32_768, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, packed ``ids`` and ``n_tokens`` per row, matching a single tokenizer call on the full text.

    If ``decode`` is set, also decode the ids into a ``decoded`` column. Only texts longer than
    ``leaf_bytes`` are shuffled.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ``doc_id`` are preserved,
    though duplicate long rows are encoded once. Other columns are ignored, and empty input returns no rows.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for two characters")
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)
    result_schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    texts_df = docs_df.select(doc_id(), to_utf8().alias("text"))
    is_long = length("text") > leaf_bytes

    unsplit_df = map_batches(
        texts_df.filter(~is_long),
        partial(_encode_unsplit_documents, broadcast_codec, decode),
        result_schema,
    )

    chunk_schema = "doc_id long, content long, leaf long, text binary"
    long_texts_df = texts_df.filter(is_long).withColumn("content", xxhash64("text"))
    chunks_df = map_batches(
        long_texts_df, partial(_split_into_chunks, leaf_bytes), chunk_schema
    )
    deduped_df = chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("copies"))
    encoded_df = map_batches(
        deduped_df,
        partial(_encode_chunks, broadcast_codec),
        f"{chunk_schema}, copies long, ids binary",
    )
    sorted_df = encoded_df.repartition("doc_id", "content").sortWithinPartitions(
        "doc_id", "content", "leaf"
    )
    merged_df = map_batches(
        sorted_df,
        partial(_merge_document_chunks, broadcast_codec, decode),
        result_schema,
    )

    return unsplit_df.unionByName(merged_df).withColumn(
        "n_tokens", expr(f"length(ids) DIV {ID_TYPE.itemsize}")
    )


def decode_documents(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row's packed ``ids`` and return ``doc_id`` and ``text``. Null ``ids`` decode to an empty string."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast_codec.value.decode(batch["ids"]),
                }
            )

    ids_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(ids_df, decode, "doc_id long, text string")


def bisect_text(text: bytes, leaf_bytes: int) -> Iterator[bytes]:
    """Split UTF-8 text into ordered chunks of at most ``leaf_bytes``, respecting only code point boundaries."""
    if len(text) <= leaf_bytes:
        yield text
        return
    middle = len(text) // 2
    while text[middle] & 0xC0 == 0x80:
        middle -= 1
    yield from bisect_text(text[:middle], leaf_bytes)
    yield from bisect_text(text[middle:], leaf_bytes)


def merge_chunks(chunks: Sequence[EncodedChunk], codec: Codec) -> EncodedChunk:
    """Merge consecutive chunks with a balanced tree reduction."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return join(
        merge_chunks(chunks[:middle], codec),
        merge_chunks(chunks[middle:], codec),
        codec,
    )


def join(left: EncodedChunk, right: EncodedChunk, codec: Codec) -> EncodedChunk:
    """Merge two adjacent encoded chunks by re-encoding a window across their boundary.

    Comparing the window's encoding with those of its halves shows which tokens the merge changes. A side
    matches when its half reproduces those tokens plus ``MIN_MATCHING_TOKENS`` unchanged ones. Every adjacent
    token pair in the result then comes from a valid encoding, which for BPE makes the full sequence valid.
    In the worst case, the window grows to cover both chunks.
    """
    window_chars = max(INITIAL_WINDOW_CHARS, codec.longest_added_token)
    while True:
        tail = left.text[-window_chars:]
        head = right.text[:window_chars]
        tail_ids, head_ids, window_ids = map(
            codec.encode_text, (tail, head, tail + head)
        )
        prefix_len = _common_prefix_length(window_ids, tail_ids)
        suffix_len = _common_prefix_length(
            window_ids[prefix_len:][::-1], head_ids[::-1]
        )
        num_changed_left = len(tail_ids) - prefix_len
        num_changed_right = len(head_ids) - suffix_len

        left_matches = window_chars >= len(left.text) or _window_matches(
            tail, tail_ids[::-1], left.ids[::-1], num_changed_left
        )
        right_matches = window_chars >= len(right.text) or _window_matches(
            head, head_ids, right.ids, num_changed_right
        )
        if left_matches and right_matches:
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - num_changed_left],
                    boundary_ids,
                    right.ids[num_changed_right:],
                ]
            )
            return EncodedChunk(left.text + right.text, ids)
        window_chars *= 2


def _window_matches(
    window: str, window_ids: np.ndarray, chunk_ids: np.ndarray, num_changed: int
) -> bool:
    """Check that the window reproduces enough of the chunk's ids, both ordered outward from the boundary.

    The window must contain a base character, since normalisation can span any number of combining marks.
    """
    has_base_character = any(
        not unicodedata.category(character).startswith("M") for character in window
    )
    return (
        has_base_character
        and _common_prefix_length(window_ids, chunk_ids)
        >= num_changed + MIN_MATCHING_TOKENS
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_len = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_len] != second[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _build_result_batch(
    codec: Codec, decode: bool, doc_ids: pa.Array, ids: pa.Array
) -> pa.RecordBatch:
    batch = pa.record_batch({"doc_id": doc_ids, "ids": ids})
    return batch.append_column("decoded", codec.decode(ids)) if decode else batch


def _encode_unsplit_documents(
    codec: Broadcast[Codec], decode: bool, batches: Batches
) -> Batches:
    for batch in _encode_chunks(codec, batches):
        yield _build_result_batch(codec.value, decode, batch["doc_id"], batch["ids"])


def _split_into_chunks(leaf_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        chunks_by_row = [
            list(bisect_text(text.as_py(), leaf_bytes)) for text in batch["text"]
        ]
        row_indices, chunk_indices, texts = zip(
            *(
                (i, *chunk)
                for i, chunks in enumerate(chunks_by_row)
                for chunk in enumerate(chunks)
            )
        )
        doc_keys = batch.select(["doc_id", "content"]).take(pa.array(row_indices))
        yield doc_keys.append_column("leaf", pa.array(chunk_indices)).append_column(
            "text", pa.array(texts)
        )


def _encode_chunks(codec: Broadcast[Codec], batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        yield batch.append_column("ids", codec.value.encode(batch["text"]))


def _merge_document_chunks(
    codec: Broadcast[Codec], decode: bool, batches: Batches
) -> Batches:
    rows = (
        row for batch in split_batches(batches, "text") for row in batch.to_pylist()
    )
    for (document_id, _, copies), chunk_rows in groupby(
        rows, itemgetter("doc_id", "content", "copies")
    ):
        chunks = [
            EncodedChunk(chunk["text"].decode(), np.frombuffer(chunk["ids"], ID_TYPE))
            for chunk in chunk_rows
        ]
        ids = merge_chunks(chunks, codec.value).ids.tobytes()
        result = _build_result_batch(
            codec.value, decode, pa.array([document_id], pa.int64()), pa.array([ids])
        )
        for _ in range(copies):
            yield result
