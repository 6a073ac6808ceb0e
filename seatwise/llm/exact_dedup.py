"""Exact deduplication using an extendible hash index on shared storage.

Texts are keyed by hash. A directory maps each key range to a bucket, and doubles whenever an
overfull bucket cannot otherwise be split. Each bucket is processed by one task, which chains texts
with the same key, compares their bytes and stores one entry per distinct text, so a hash collision
never merges different texts. Duplicates are also merged before the shuffle, so a task receives at
most one copy of a text per input batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from seatwise.llm.batches import Batches, split_batches, map_batches
from seatwise.llm.corpus import quoted_column, doc_id, row_key, text_or_empty
from seatwise.llm.hash_directory import KEY_BITS, HashDirectory
from seatwise.operators.joins import salted_lookup_join, null_safe_join
from seatwise.session import checkpoint, new_run_dir
from seatwise.sources.files import Folder

# Sorts the row to keep first within each key: by descending id, nulls last, then by a hash of the whole row.
_KEEP_ORDER = ("keep_id", "tie_break")


@dataclass(frozen=True)
class BucketLayout:
    """Bucket sizing and hashing settings for the index.

    Buckets split above ``bucket_bytes`` of distinct text, and overflow once they reach ``max_depth``, which
    also bounds the data that is collected or broadcast. Reducing ``hash_bits`` only lengthens collision chains.
    """

    bucket_bytes: int = 32 << 20
    max_depth: int = 20
    hash_bits: int = KEY_BITS

    def key(self) -> Column:
        """Return the hash key of the ``text`` column."""
        hash_prefix = shiftrightunsigned(xxhash64(text_or_empty()), 64 - self.hash_bits)
        return shiftleft(hash_prefix, KEY_BITS - self.hash_bits).alias("key")


class TextIndex:
    """A persisted index, consisting of a hash directory and one Parquet partition per bucket."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        layout: BucketLayout = BucketLayout(),
        extend: TextIndex | None = None,
        sizes: DataFrame | None = None,
    ) -> TextIndex:
        """Index ``docs`` in a new ``folder``, starting from the entries and directory of ``extend`` if given.

        Pass ``sizes`` to avoid a scan when the ``key`` and ``bytes`` of all texts are already available.
        """
        spark = docs.sparkSession
        index = cls(spark, folder or new_run_dir(spark, "text-index"))
        entries = _to_index_entries(docs)
        if extend:
            entries = entries.unionByName(extend.entries().select(entries.columns))
        entries = entries.select("*", layout.key(), lit(0).alias("bucket"))

        sizes = (
            entries.select("key", octet_length("text").alias("bytes"))
            if sizes is None
            else sizes
        )
        directory = _grow_directory(
            extend.directory() if extend else HashDirectory(), sizes, layout
        )
        bucketed_df = map_batches(
            entries,
            partial(_assign_buckets, spark.sparkContext.broadcast(directory)),
            entries.schema,
        )
        partitioned_df = bucketed_df.repartitionById(directory.bucket_count, "bucket")
        sorted_df = partitioned_df.sortWithinPartitions(
            "key", *map(desc_nulls_last, _KEEP_ORDER)
        )
        deduped_df = map_batches(
            sorted_df, _deduplicate_sorted_batches, entries.schema
        ).withColumn("text_sha256", sha2("text", 256))

        deduped_df.write.partitionBy("bucket").parquet(f"{index._folder.path}/buckets")
        index._folder.create_text("schema.json", deduped_df.schema.json())
        index._folder.create_bytes("directory", directory.local_depths.tobytes())
        return index

    def directory(self) -> HashDirectory:
        """Load the stored hash directory."""
        return HashDirectory(
            np.frombuffer(self._folder.read_bytes("directory"), np.uint8)
        )

    def entries(self) -> DataFrame:
        """Read each distinct ``text`` with its ``bucket``, ``key``, ``text_sha256``, ``keep_id`` and ``group_size``."""
        schema = StructType.fromJson(json.loads(self._folder.read_text("schema.json")))
        return self._spark.read.schema(schema).parquet(f"{self._folder.path}/buckets")

    def documents(self) -> DataFrame:
        """Return the retained row for each distinct text, with its original columns."""
        entries = self.entries()
        text = when(col("row.text"), col("text").cast("string"))
        columns = entries.schema["row"].dataType.names
        return entries.select(
            *(
                (text if name == "text" else col("row")[name]).alias(name)
                for name in columns
            )
        )


def find_exact_duplicates(
    docs: DataFrame, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared byte for byte regardless of length, and null is treated as empty. Each group
    retains its largest id, or a null id if it has no other. Exactly one row per group is marked ``kept``,
    even if its id is duplicated. Other columns are ignored, and empty input produces no rows.
    """
    text = text_or_empty()
    keyed_df = checkpoint(
        docs.select(
            doc_id(),
            layout.key(),
            octet_length(text).alias("bytes"),
            sha2(text, 256).alias("text_sha256"),
            monotonically_increasing_id().alias("number"),
        )
    )
    entries = TextIndex.build(
        docs.select("doc_id", "text"), layout=layout, sizes=keyed_df
    ).entries()
    first_rows = keyed_df.groupBy("text_sha256", col("doc_id").alias("keep_id")).agg(
        F.min("number").alias("first")
    )
    groups = entries.select("text_sha256", "keep_id", "group_size")
    groups = null_safe_join(groups, first_rows, ["text_sha256", "keep_id"], "inner")
    return salted_lookup_join(
        keyed_df, groups, "text_sha256", "inner", spread_by="number"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("number") == col("first")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged and one per text. Texts are shuffled once."""
    return TextIndex.build(docs, layout=layout).documents()


def _to_index_entries(docs: DataFrame) -> DataFrame:
    """Convert each row to an index entry with group size 1. In the ``row`` struct, ``text`` becomes a not-null flag."""
    fields = [
        col(name).isNotNull().alias(name) if name == "text" else quoted_column(name)
        for name in docs.columns
    ]
    return docs.select(
        text_or_empty().cast("binary").alias("text"),
        doc_id().alias("keep_id"),
        row_key(docs)["content"].alias("tie_break"),
        lit(1).cast("long").alias("group_size"),
        struct(*fields).alias("row"),
    )


def _grow_directory(
    directory: HashDirectory, sizes: DataFrame, layout: BucketLayout
) -> HashDirectory:
    """Grow the directory to fit the distinct texts, using a size histogram with about eight bins per bucket."""
    distinct_df = checkpoint(sizes.select("key", "bytes").distinct())
    total_bytes = distinct_df.agg(F.sum("bytes")).first()[0] or 0
    depth = max(
        directory.depth,
        min((total_bytes // layout.bucket_bytes).bit_length() + 3, layout.max_depth),
    )
    prefixes, prefix_bytes = (
        distinct_df.groupBy(shiftright("key", KEY_BITS - depth))
        .sum("bytes")
        .toArrow()
        .columns
    )
    histogram = np.zeros(1 << depth, np.int64)
    histogram[prefixes.to_numpy()] = prefix_bytes.to_numpy()
    return directory.split_overfull(histogram, layout.bucket_bytes)


def _assign_buckets(directory: Broadcast[HashDirectory], batches: Batches) -> Batches:
    sort_keys = [("key", "ascending"), *((name, "descending") for name in _KEEP_ORDER)]
    for batch in batches:
        for merged in _deduplicate_sorted_batches([batch.sort_by(sort_keys)]):
            yield _replace_column(
                merged, "bucket", directory.value.buckets_of(merged["key"].to_numpy())
            )


def _deduplicate_sorted_batches(batches: Batches) -> Batches:
    """Merge duplicate texts in a stream sorted by key, buffering only the last key's collision chain."""
    pending_chain: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "text"):
        merged = _merge_duplicate_entries(pa.concat_batches([*pending_chain, batch]))
        keys = merged["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending_chain = [merged[last_key_start:]]
        yield merged[:last_key_start]
    yield from pending_chain


def _merge_duplicate_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each entry into the first one with identical text in its key's chain, or append it if none matches."""
    keys = entries["key"].to_numpy()
    texts = entries["text"]
    group_sizes = entries["group_size"].to_numpy().copy()
    chains: dict[int, list[int]] = {}
    for row_idx in (np.flatnonzero(keys[1:] == keys[:-1]) + 1).tolist():
        chain = chains.setdefault(keys[row_idx], [row_idx - 1])
        match_idx = next(
            (idx for idx in chain if texts[idx].equals(texts[row_idx])), None
        )
        if match_idx is None:
            chain.append(row_idx)
        else:
            group_sizes[match_idx] += group_sizes[row_idx]
            group_sizes[row_idx] = 0
    return _replace_column(entries, "group_size", group_sizes).filter(
        pa.array(group_sizes > 0)
    )


def _replace_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index(name), batch.schema.field(name), pa.array(values)
    )
