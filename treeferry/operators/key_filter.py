"""A blocked Bloom filter stored as a table, so that it can be built, saved and queried in parallel.

Each key sets a few bits within one 64-bit word, so a lookup is a single equi-join on the word index.
At two bytes of filter per key, the false positive rate is about 1 in 250.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.storage import SizedDataFrame, get_broadcast_threshold

_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 7
_BYTES_PER_WORD_ROW = 16

# A prefilter avoids shuffling file contents, which justifies a broadcast of this many times the usual threshold.
_PREFILTER_SIZE_FACTOR = 16


def _with_bloom_bits(keys: DataFrame, key_col: str, num_words: int) -> DataFrame:
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_SET_PER_KEY)
    )
    return keys.selectExpr("*", f"xxhash64('bits', {key_col}) AS _hash").selectExpr(
        *keys.columns,
        f"pmod(xxhash64({key_col}), {num_words}L) AS word_no",
        f"{bitmask_expr} AS key_bits",
    )


def _word_count(num_keys: int) -> int:
    return 1 + num_keys // _KEYS_PER_WORD


def _build_bloom_filter(keys: DataFrame, key_col: str, num_words: int) -> DataFrame:
    return (
        _with_bloom_bits(keys.select(key_col), key_col, num_words)
        .groupBy("word_no")
        .agg(F.expr("bit_or(key_bits) AS bits"))
    )


def _probe_bloom_filter(
    keys: DataFrame, key_col: str, key_filter: DataFrame, num_words: int
) -> DataFrame:
    return (
        _with_bloom_bits(keys, key_col, num_words)
        .join(key_filter, "word_no", "left")
        .selectExpr(*keys.columns, "(bits & key_bits) <=> key_bits AS maybe_exists")
    )


def build_key_filter(keys: DataFrame, key_col: str = "dest_key") -> DataFrame:
    """Build a Bloom filter over ``key_col`` as rows of (word_no, bits, words), ready to be saved."""
    num_words = _word_count(keys.count())
    return (
        _build_bloom_filter(keys, key_col, num_words)
        .selectExpr("*", f"{num_words}L AS words")
        .sortWithinPartitions("word_no")
    )


def mark_maybe_exists(
    keys: DataFrame, key_filter: DataFrame, key_col: str = "dest_key"
) -> DataFrame:
    """Add ``maybe_exists``. There are no false negatives, so only rows where it is true need a remote probe."""
    first_row = key_filter.select("words").first()
    return _probe_bloom_filter(
        keys,
        key_col,
        key_filter.select("word_no", "bits"),
        first_row["words"] if first_row else 1,
    )


def prefilter(df: DataFrame, join_keys: SizedDataFrame, key_col: str) -> DataFrame:
    """Use a Bloom filter to drop nearly all rows with no match in ``join_keys`` at scan time, before a shuffle.

    Applies only when ``join_keys`` is too large to broadcast but its filter isn't; otherwise returns ``df`` unchanged.
    """
    num_words = _word_count(join_keys.rows)
    if (
        join_keys.is_small
        or num_words * _BYTES_PER_WORD_ROW
        > _PREFILTER_SIZE_FACTOR * get_broadcast_threshold(df.sparkSession)
    ):
        return df
    key_filter = F.broadcast(_build_bloom_filter(join_keys.frame, key_col, num_words))
    return (
        _probe_bloom_filter(df, key_col, key_filter, num_words)
        .where("maybe_exists")
        .drop("maybe_exists")
    )
