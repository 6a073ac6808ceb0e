"""Near-duplicate detection by SimHash fingerprints, linked through a Gray-order index."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct
from xxhash import xxh64_intdigest

from seatwise.llm.batches import map_texts, to_bytes_list
from seatwise.llm.components import connected_components
from seatwise.llm.corpus import row_key, replicate_rows, text_or_empty
from seatwise.llm.gray_index import FINGERPRINT_BITS, GrayIndex
from seatwise.operators.joins import salted_lookup_join
from seatwise.session import checkpoint

SEED = 42
# The largest batch that cannot overflow a uint16 counter.
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the word shingles, including duplicates.

    A-Z are lowercased first. A text with fewer than ``shingle_words`` words is one shingle; one with none returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, index: GrayIndex = GrayIndex(2)
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for every row.

    Fingerprints within the index's distance are linked, and ``component_id`` is the smallest id in the
    connected component. Only distinct fingerprints are searched, so exact duplicates add no search cost.
    Long texts are not truncated. Null, empty and blank texts have fingerprint 0, which links like any other.
    A component's id is null only if all its ids are. Exactly one row with that id is marked ``kept``, even
    if the row is duplicated. Other columns are only tie-breakers, and empty input returns no rows.
    """
    fingerprint_col = map_texts(
        docs.sparkSession,
        text_or_empty().cast("binary"),
        partial(_compute_fingerprints, shingle_words),
        "long",
    )
    fingerprints = docs.select(
        row_key(docs).alias("row_key"), fingerprint_col.alias("fingerprint")
    )
    fingerprints = checkpoint(
        fingerprints.withColumn("number", monotonically_increasing_id())
    )

    roots = connected_components(index.links(fingerprints)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = salted_lookup_join(
        fingerprints, roots, "fingerprint", "left", spread_by="number"
    )
    with_roots = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )

    first_row = F.min(struct(col("row_key.doc_id").isNull(), "row_key", "number"))
    representatives = checkpoint(
        with_roots.groupBy("root").agg(first_row.alias("leader"))
    )
    return salted_lookup_join(
        with_roots, representatives, "root", "inner", spread_by="number"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        col("leader.row_key.doc_id").alias("component_id"),
        (col("number") == col("leader.number")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, index: GrayIndex = GrayIndex(2)
) -> DataFrame:
    """Return the one row per component that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    components = find_near_duplicates(docs, shingle_words, index)
    return replicate_rows(
        docs, components.select("row_key", col("kept").cast("long").alias("copies"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.array(
            [fingerprint(text, shingle_words) for text in to_bytes_list(texts)],
            np.uint64,
        ).view(np.int64)
    )
