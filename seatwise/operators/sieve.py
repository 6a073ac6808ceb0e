"""Bloom filters that prefilter a large table to avoid shuffling most of its rows.

A Bloom filter has false positives but no false negatives, so it is always followed by an exact check.
Its bit array is capped at 8 MB; adding more keys only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from seatwise.operators.joins import null_safe_join
from seatwise.session import checkpoint

# A key's hash selects a block (by its lowest bits), a 64-bit word in that block, and three bits in that word.
_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_EXPR = "_hash & 65535"
_WORD_INDEX_EXPR = f"int(shiftright(_hash, 16) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (20, 26, 32)
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. ``keys`` maps the key columns to their data types. Null keys are treated as equal."""

    keys: dict[str, str]
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in ``df``."""
        return cls._of_hashes(_hash_keys(df, keys), df, keys)

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Eagerly build a filter from the duplicate keys in ``df``, shuffling only one column."""
        # A single key column compresses better than its hash.
        counts_df = (
            df.groupBy(*keys)
            if len(keys) == 1
            else _hash_keys(df, keys).groupBy("_hash")
        ).count()
        duplicates_df = counts_df.filter("count > 1")
        return cls._of_hashes(
            _hash_keys(duplicates_df, keys) if len(keys) == 1 else duplicates_df,
            df,
            keys,
        ).computed()

    @classmethod
    def of_shared(
        cls, df: DataFrame, other_df: DataFrame, keys: Sequence[str]
    ) -> BloomFilter:
        """Eagerly build a filter from the keys in both ``df`` and ``other_df``, shuffling only their hashes."""
        hashes_df = _hash_keys(df, keys)
        if _get_key_types(df, keys) == _get_key_types(other_df, keys):
            hashes_df = hashes_df.distinct().join(
                _hash_keys(other_df, keys).distinct(), "_hash"
            )
        return cls._of_hashes(hashes_df, df, keys).computed()

    @classmethod
    def _of_hashes(
        cls, hashes_df: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> BloomFilter:
        return cls(_get_key_types(df, keys), _blocks(hashes_df, expr(_BIT_MASK_EXPR)))

    def computed(self) -> BloomFilter:
        """Return an eagerly checkpointed copy of this filter that can be reused without recomputation."""
        return replace(self, blocks=checkpoint(self.blocks))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        # Equal keys only produce the same hash if their data types match.
        if _get_key_types(df, list(self.keys)) != self.keys:
            return df, df.filter(lit(False))
        return _split_by_membership(
            df, list(self.keys), self.blocks, expr(_BIT_MASK_EXPR)
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match the filter, which may include false positives."""
        return self.split(df)[0]


def bloom_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against ``exclude_df`` using null-safe equality. Only possible matches are shuffled."""
    candidates_df, unmatched_df = BloomFilter.of(exclude_df, keys).split(df)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, exclude_df.select(*keys), keys, "left_anti")
    )


def count_row_occurrences(df: DataFrame, id_column: str) -> DataFrame:
    """Return each distinct row with its ``count``. Only rows with a possibly duplicate ID are shuffled in full."""
    candidates_df, unique_df = BloomFilter.of_repeated(df, [id_column]).split(df)
    return unique_df.withColumn("count", lit(1).cast("long")).unionByName(
        candidates_df.groupBy(*df.columns).count()
    )


def prefilter_by_periods(
    df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_column: str,
    bounds: tuple[Column | str, Column | str],
    step_days: int,
) -> DataFrame:
    """Prefilter ``df``, keeping at least every row dated within the ``bounds`` of one of its key's periods.

    Each bit represents a bucket of ``step_days`` days, and buckets map to a word's bits modulo 64.
    ``df`` is returned unfiltered if broadcast joins are disabled in the session.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if not broadcast_enabled or _get_key_types(df, [key]) != _get_key_types(
        periods_df, [key]
    ):
        return df

    def to_bucket(timestamp: Column | str) -> Column:
        return floor(unix_date(to_date(timestamp)) / step_days)

    def to_bit_mask(bucket: Column) -> Column:
        bit_index = (bucket + shiftright("_hash", 32)).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    first_bucket, last_bucket = map(to_bucket, bounds)
    covered_buckets = explode(
        when(
            first_bucket <= last_bucket,
            sequence(first_bucket, least(last_bucket, first_bucket + 63)),
        )
    )
    buckets_df = periods_df.select(
        xxhash64(key).alias("_hash"), covered_buckets.alias("_step")
    )
    return _split_by_membership(
        df,
        [key],
        _blocks(buckets_df, to_bit_mask(col("_step"))),
        to_bit_mask(to_bucket(date_column)),
    )[0]


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    return dict(df.select(*keys).dtypes)


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("_hash"))


def _blocks(hashes_df: DataFrame, bit_mask: Column) -> DataFrame:
    """Build the filter's non-empty blocks by ORing each hash's ``bit_mask`` into its word."""
    masks_df = hashes_df.select(
        expr(_BLOCK_INDEX_EXPR).alias("_block"),
        expr(_WORD_INDEX_EXPR).alias("word"),
        bit_mask.alias("bits"),
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {word_index}, bits, 0L))"
        for word_index in range(_WORDS_PER_BLOCK)
    )
    return masks_df.groupBy("_block").agg(expr(f"array({words_sql})").alias("_words"))


def _split_by_membership(
    df: DataFrame, keys: Sequence[str], blocks_df: DataFrame, bit_mask: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``bit_mask`` bits are all set in the filter, and the remaining rows."""
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    joined_df = hashed_df.join(
        broadcast(blocks_df), expr(_BLOCK_INDEX_EXPR) == col("_block"), "left"
    )
    might_contain = coalesce(
        expr(f"_words[{_WORD_INDEX_EXPR}]").bitwiseAND(bit_mask) == bit_mask, lit(False)
    )
    return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
        ~might_contain
    ).select(*df.columns)
