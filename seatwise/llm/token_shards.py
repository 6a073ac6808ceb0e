"""Token ids stored as grammar-compressed binary shards with random access.

Each task writes one file of shards, and every shard has its own Re-Pair grammar. The layout is little-endian:

    header      magic, bytes per symbol, and the counts of documents, terminals, rules and symbols
    documents   ids (i64), id null flags (u8) and document end offsets (i64)
    grammar     terminals (u32), rules (two symbols each) and their expansion lengths (u32)
    seek points the token offset of every 256th symbol (i64)
    sequence    the symbols

A Parquet ``manifest`` records each shard's offset in its file and in the token stream. Every task attempt
writes a uniquely named file, and only files listed in the manifest are read, so executor loss is safe.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from seatwise.llm.batches import Batches, split_batches, map_batches, unflatten
from seatwise.llm.codec import ID_TYPE, Codec, unpack
from seatwise.llm.corpus import doc_id, get_shuffle_partitions, to_utf8
from seatwise.llm.grammar import Grammar, compress
from seatwise.llm.prefix_sums import with_exclusive_prefix_sum
from seatwise.session import checkpoint
from seatwise.sources.files import Folder

MAGIC = b"RPG1"
SYMBOLS_PER_SEEK_POINT = 256
# Bytes of text per encoding batch. Each distinct word is looked up only once per batch.
ENCODE_BATCH_BYTES = 6 << 20

_HEADER = struct.Struct("<4sI4Q")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    codec: Codec,
    end_id: int = 0,
    shard_tokens: int = 1 << 20,
) -> TokenShards:
    """Encode every row, append ``end_id`` and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    A shard ends after the document that brings it to ``shard_tokens``, so documents are never split. A null
    or empty text encodes to just ``end_id``. Null ids sort first, and rows with duplicate ids are all stored,
    ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    ``folder`` must be on a shared file system that PyArrow can also open.
    """
    spark = docs.sparkSession
    shards = TokenShards(spark, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    texts = (
        docs.select(doc_id(), to_utf8().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    write_partition = partial(
        _write_file,
        shards.folder,
        spark.sparkContext.broadcast(codec),
        end_id,
        shard_tokens,
    )
    entries = checkpoint(
        map_batches(
            texts,
            write_partition,
            "part long, file string, offset long, bytes long, n_tokens long",
        )
    )
    manifest = with_exclusive_prefix_sum(
        entries, [], ["part", "offset"], "n_tokens", "start"
    )
    manifest.drop("part").hint("rebalance").write.parquet(f"{shards.folder}/manifest")
    return shards


class TokenShards:
    """Reader for a folder written by ``write_token_shards``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = Folder(spark, folder).qualified_path

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``offset`` and ``bytes``, and its ``start`` and ``n_tokens`` in the stream."""
        return self._spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Decode every document, returning ``doc_id``, ``start``, ``n_tokens`` and the packed ``ids``."""
        manifest = self.manifest()
        repartitioned = manifest.repartitionByRange(
            get_shuffle_partitions(manifest), "start"
        )
        read_partition = partial(_read_documents, self.folder)
        return map_batches(
            repartitioned,
            read_partition,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clipped to the stream. Only symbols covering the range are read."""
        overlapping = self.manifest().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        parts = [np.empty(0, ID_TYPE)]
        for entry in sorted(overlapping.collect(), key=lambda entry: entry.start):
            with _open_file(self.folder, entry.file) as file:
                local_start, local_stop = max(start - entry.start, 0), min(
                    stop - entry.start, entry.n_tokens
                )
                parts.append(Shard(file, entry.offset).read(local_start, local_stop))
        return np.concatenate(parts)


class Shard:
    """One shard of an open file. Its tables are loaded eagerly, and its symbol sequence is read on demand."""

    def __init__(self, file: pa.NativeFile, offset: int):
        def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(np.dtype(dtype).itemsize * count), dtype, count
            )

        file.seek(offset)
        magic, symbol_width, num_docs, num_terminals, num_rules, self._symbols = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != MAGIC:
            raise ValueError(f"no token shard starts at byte {offset}")
        self._symbol_type = np.dtype(f"<u{symbol_width}")
        self.doc_ids = pa.array(
            read_array("<i8", num_docs), mask=read_array("?", num_docs)
        )
        self.bounds = np.concatenate([[0], read_array("<i8", num_docs)])
        self.grammar = Grammar(
            read_array(ID_TYPE, num_terminals),
            read_array(self._symbol_type, 2 * num_rules).reshape(-1, 2),
            read_array("<u4", num_rules),
        )
        self._marks = read_array("<i8", -(-self._symbols // SYMBOLS_PER_SEEK_POINT))
        self._file = file
        self._sequence_offset = file.tell()

    @staticmethod
    def pack(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> bytes:
        """Serialize a shard. Consecutive ``bounds`` delimit each document in ``ids``."""
        grammar, sequence = compress(ids)
        symbol_type = f"<u{sequence.itemsize}"
        lengths = grammar.symbol_lengths()[sequence]
        counts = len(doc_ids), len(grammar.terminals), len(grammar.rules), len(sequence)
        tables = [
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            bounds[1:].astype("<i8"),
            grammar.terminals.astype(ID_TYPE),
            grammar.rules.astype(symbol_type),
            grammar.lengths.astype("<u4"),
            (np.cumsum(lengths) - lengths)[::SYMBOLS_PER_SEEK_POINT].astype("<i8"),
            sequence.astype(symbol_type),
        ]
        return _HEADER.pack(MAGIC, sequence.itemsize, *counts) + b"".join(
            table.tobytes() for table in tables
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` of this shard."""
        seek_index = int(np.searchsorted(self._marks, start, side="right")) - 1
        first_symbol = seek_index * SYMBOLS_PER_SEEK_POINT
        num_symbols = (
            min(
                int(np.searchsorted(self._marks, stop)) * SYMBOLS_PER_SEEK_POINT,
                self._symbols,
            )
            - first_symbol
        )
        symbol_width = self._symbol_type.itemsize
        token_offset = int(self._marks[seek_index])
        buffer = self._file.read_at(
            num_symbols * symbol_width,
            self._sequence_offset + first_symbol * symbol_width,
        )
        return self.grammar.expand(
            np.frombuffer(buffer, self._symbol_type, num_symbols),
            start - token_offset,
            stop - token_offset,
        )


def _open_file(folder: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(folder)
    return fs.open_input_file(f"{path}/{file_name}")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(folder.removeprefix("file:").replace("s3a://", "s3://"))


def _encode_batches(codec: Codec, end_id: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
        ids, bounds = unpack(codec.encode(batch["text"]))
        terminated_ids = unflatten(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _group_into_shards(batches: Batches, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    pending, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            bounds = unpack(batch["ids"])[1]
            num_rows = min(int(np.searchsorted(bounds, remaining_tokens)), len(batch))
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_tokens = remaining_tokens - bounds[num_rows]
            if remaining_tokens <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_tokens = [], shard_tokens
    if pending:
        yield pa.concat_batches(pending)


def _write_file(
    folder: str,
    codec: Broadcast[Codec],
    end_id: int,
    shard_tokens: int,
    batches: Batches,
) -> Batches:
    shards = _group_into_shards(
        _encode_batches(codec.value, end_id, batches), shard_tokens
    )
    if (first_shard := next(shards, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.rpg"
    entries = []
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for shard in chain([first_shard], shards):
            ids, bounds = unpack(shard["ids"])
            offset, size = file.tell(), file.write(
                Shard.pack(shard["doc_id"], ids, bounds)
            )
            entries.append(
                {
                    "part": partition_id,
                    "file": file_name,
                    "offset": offset,
                    "bytes": size,
                    "n_tokens": len(ids),
                }
            )
    yield pa.RecordBatch.from_pylist(entries)


def _read_documents(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_file(folder, entry["file"]) as file:
            shard = Shard(file, entry["offset"])
            ids = unflatten(shard.read(0, entry["n_tokens"]), shard.bounds)
        starts = entry["start"] + shard.bounds[:-1]
        token_counts = np.diff(shard.bounds)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": token_counts,
                "ids": ids,
            }
        )
