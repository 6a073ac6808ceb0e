"""Corpus table loading and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    transform,
    xxhash64,
)

from seatwise.session import checkpoint

# Decision rows are fixed-width, so this limit keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_DECISIONS = 500_000

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8(column: str = "text") -> Column:
    """Convert ``column`` to valid UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).cast("binary")


def assign_fold(folds: int, column: str = "doc_id") -> Column:
    """Assign a fold using the CRC-32 of the id string modulo ``folds``. Returns null for a null id."""
    return crc32(col(column).cast("string").cast("binary")) % folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(docs_df: DataFrame) -> Column:
    """Build a compact, non-null join key shared only by exact duplicate rows.

    Per-row decisions are computed on narrow tables and joined back on this key, so they match the
    correct rows even when ids are null or duplicated.
    """
    other_cols = [quoted_column(name) for name in docs_df.columns if name != "text"]
    content_hash = xxhash64(
        text_or_empty(), col("text").isNull(), to_json(struct(*other_cols))
    )
    return struct(doc_id(), content_hash.alias("content"))


def replicate_rows(docs_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Replicate rows of ``docs_df`` according to ``copies_df``, which has a ``row_key`` and ``copies`` for each row.

    Only keys whose total copy count is not 1 are joined. That lookup table is broadcast if it is small.
    Otherwise a shuffle hash join shuffles the documents once, with the lookup table as the build side.
    Exact duplicates are removed first to avoid partition skew.
    """
    totals_df = checkpoint(
        copies_df.groupBy("row_key").agg(
            count("*").alias("rows"), F.sum("copies").alias("copies")
        )
    )
    is_changed = col("copies") != 1
    is_duplicate = col("rows") > 1
    num_changed_keys, num_duplicate_keys = totals_df.agg(
        count_if(is_changed), count_if(is_duplicate)
    ).first()

    keyed_df = docs_df.select(
        struct("*").alias("row"), row_key(docs_df).alias("row_key")
    )
    if num_duplicate_keys:
        keyed_df = _deduplicate_by_row_key(
            keyed_df,
            totals_df.filter(is_duplicate).select("row_key"),
            num_duplicate_keys,
        )
    changes_df = totals_df.filter(is_changed).hint(
        "broadcast" if num_changed_keys <= MAX_BROADCAST_DECISIONS else "shuffle_hash"
    )
    copies = array_repeat(lit(True), coalesce("copies", lit(1)).cast("int"))
    return (
        keyed_df.join(changes_df, "row_key", "left")
        .select("row", explode(copies))
        .select("row.*")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _deduplicate_by_row_key(
    keyed_df: DataFrame, duplicate_keys_df: DataFrame, num_duplicate_keys: int
) -> DataFrame:
    """Keep one row per ``row_key``. If few keys are duplicated, only their rows are shuffled and sorted."""

    def keep_first_per_key(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("row_key")
        )
        return (
            rows.withColumn("position", row_number)
            .filter("position = 1")
            .drop("position")
        )

    if num_duplicate_keys > MAX_BROADCAST_DECISIONS:
        return keep_first_per_key(keyed_df)
    unique_df, duplicates_df = (
        keyed_df.join(broadcast(duplicate_keys_df), "row_key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(keep_first_per_key(duplicates_df))
