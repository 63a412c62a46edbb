"""Prefilter rows against a large key set without shuffling them.

The keys go into a Bloom filter of bounded size, which is broadcast as a table of 64-bit words. Matching is
null-safe and has no false negatives. The false positive rate is about 3% and rises once the filter is
saturated, so an exact check must follow. Rows with equal keys always get the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from tillwright import scratch
from tillwright.operators.columns import quoted
from tillwright.operators.sizes import is_small

KEYS_PER_BLOCK = 32
WORDS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 19


def split(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys_df``."""
    flagged_df = _with_bloom_filter_flag(df, keys_df, "_passes")
    return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
        "NOT _passes"
    ).drop("_passes")


def prefilter_by_keys(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return a superset of the rows that match any of ``key_dfs``. A small DataFrame is returned unchanged."""
    if is_small(df):
        return df
    flag_cols = [f"_passes_{index}" for index in range(len(key_dfs))]
    for keys_df, flag_col in zip(key_dfs, flag_cols, strict=True):
        df = _with_bloom_filter_flag(df, keys_df, flag_col)
    return df.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def find_duplicate_candidates(
    df: DataFrame, on: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return a superset of the rows with duplicate keys. Only hashes are shuffled, into ``num_partitions`` if given."""
    return split_duplicate_candidates(df, on, num_partitions)[0]


def split_duplicate_candidates(
    df: DataFrame, on: Sequence[str], num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of :func:`find_duplicate_candidates` and those whose key is definitely unique."""
    hashed_df = df.withColumn("_key", xxhash64(*map(quoted, on)))
    key_hashes_df = (
        hashed_df.select("_key").repartition(num_partitions, "_key")
        if num_partitions
        else hashed_df
    )
    duplicate_hashes_df = scratch.checkpoint(
        key_hashes_df.groupBy("_key").count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = split(hashed_df, duplicate_hashes_df)
    return candidates_df.drop("_key"), unique_df.drop("_key")


def _with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    key_cols = list(map(quoted, keys_df.columns))
    if df.select(*key_cols).dtypes != keys_df.dtypes:
        # Equal values of different types have different hashes.
        return df.withColumn(flag_col, lit(True))
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = xxhash64(*key_cols).alias("_hash")
    # A key sets one bit in each word of one block.
    block_id = expr(f"pmod(shiftright(_hash, {6 * WORDS_PER_BLOCK}), {num_blocks})")
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    }
    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    bloom_df = (
        keys_df.select(key_hash).groupBy(block_id.alias("_block")).agg(*word_aggs)
    )
    probed_df = df.select("*", key_hash).join(
        broadcast(bloom_df), block_id == col("_block"), "left"
    )
    might_contain_sql = " AND ".join(
        f"({mask} & coalesce({word}, 0L)) != 0" for word, mask in bit_masks.items()
    )
    return probed_df.withColumn(flag_col, expr(might_contain_sql)).drop(
        "_hash", "_block", *bit_masks
    )
