"""Many-to-one joins that are robust to key skew.

The lookup side is broadcast only if its measured size is small. If the other side is small instead,
its keys are used to filter the lookup table, which avoids shuffling the whole table. If both sides
are large, both are shuffled, and hot keys, including null, are salted across all partitions.
When few rows are expected to match, only those that pass a join key prefilter are shuffled.
When rows far outnumber keys, the most frequent keys use a broadcast join and only the remaining rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from tillwright import scratch
from tillwright.operators import sieve
from tillwright.operators.columns import quoted
from tillwright.operators.popular import select_hot_key_rows
from tillwright.operators.sizes import (
    input_bytes,
    is_small,
    is_small_when_materialized,
    is_materialized,
    shuffle_partitions,
)

Keys = str | Sequence[str]

# Maximum number of keys to salt. At this limit, every other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2000
# Approximate input size and minimum fraction of rows to sample when choosing keys to salt or broadcast.
SAMPLE_BYTES = 64 << 20
MIN_SAMPLE_FRACTION = 1e-5
# Maximum number of keys to push down as an IN list. Above this, a min/max range is pushed down instead.
MAX_IN_LIST_KEYS = 1000
# Types whose values are deterministic across task retries. Float sums and collected lists depend on row order.
_DETERMINISTIC_KEY_TYPES = (
    IntegralType | DecimalType | StringType | BinaryType | DateType
)


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or only a few rows per key, adding its non-key columns.

    Null keys never match unless ``null_safe`` is set. ``keys_like`` is a DataFrame with the same
    keys as ``df`` that is cheaper to scan for hot keys, such as ``df`` before earlier joins.
    Set ``sparse`` when most rows have no match and reading them twice is cheaper than shuffling them.
    """
    keys = key_list(on)
    if not is_small(lookup_df):
        if is_small(df):
            pruned_df = (
                _apply_pushdown_filter(lookup_df, df, keys[0])
                if is_materialized(lookup_df) and not null_safe
                else lookup_df
            )
            matched_lookup_df = _join(
                pruned_df,
                _distinct_keys(df, keys),
                keys,
                "left_semi",
                null_safe,
                broadcast=True,
            )
            return _join(df, matched_lookup_df, keys, how, null_safe)
        if not is_materialized(lookup_df):
            # A large input may reduce to a few keys. Measuring it is cheaper than shuffling df unnecessarily.
            lookup_df = scratch.checkpoint(lookup_df)
    if is_small(lookup_df):
        return _join(df, lookup_df, keys, how, null_safe, broadcast=True)
    hot_key_hashes = find_hot_keys(df if keys_like is None else keys_like, keys)
    candidates_df, unmatched_df = (
        sieve.split(df, lookup_df.select(*map(quoted, keys))) if sparse else (df, None)
    )
    joined_df = _salted_join(
        candidates_df, lookup_df, keys, hot_key_hashes, how, null_safe
    )
    if sparse and how not in ("inner", "left_semi"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def lookup_join_all(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left :func:`lookup_join` for each entry in ``lookups``, a mapping of join key to lookup table.

    Intended for a few tables with far fewer rows than ``df``. A table may be a projection of a wider one. If it is
    too large to broadcast, its most frequently matched rows are broadcast instead. ``df`` is read once for each
    combination of broadcast and shuffle joins, so it must be deterministic.
    """
    if is_small(df) or all(map(is_small, lookups.values())):
        return reduce(
            lambda acc, key: lookup_join(acc, lookups[key], key, keys_like=df),
            lookups,
            df,
        )
    output_cols = [
        *df.columns,
        *(
            name
            for key, lookup_df in lookups.items()
            for name in lookup_df.drop(key).columns
        ),
    ]
    small_lookups, large_lookups = {}, {}
    for key, lookup_df in lookups.items():
        materialized_df = (
            lookup_df
            if is_small(lookup_df) or is_materialized(lookup_df)
            else scratch.checkpoint(lookup_df)
        )
        (
            small_lookups
            if is_small(materialized_df) or is_small_when_materialized(materialized_df)
            else large_lookups
        )[key] = materialized_df

    # Subsets of df, indexed by their pending join keys. Splitting first prevents any shuffle from running twice.
    subsets: dict[tuple[str, ...], DataFrame] = {(): df}
    for key, lookup_df in large_lookups.items():
        hot_lookup_df = select_hot_key_rows(lookup_df, _sample(df.select(quoted(key))))
        previous_subsets, subsets = subsets, {}
        for pending_keys, subset_df in previous_subsets.items():
            if hot_lookup_df is not None:
                subsets[pending_keys] = _join(
                    subset_df, hot_lookup_df, [key], "inner", broadcast=True
                )
                subset_df = _join(
                    subset_df, hot_lookup_df, [key], "left_anti", broadcast=True
                )
            subsets[(*pending_keys, key)] = subset_df
    for key, lookup_df in large_lookups.items():
        # Force a sort-merge join: Spark estimates a projection's size from its column count and might broadcast it.
        hot_key_hashes, hinted_df = find_hot_keys(df, key), lookup_df.hint("merge")
        subsets |= {
            pending_keys: _salted_join(
                subset_df, hinted_df, [key], hot_key_hashes, "left"
            )
            for pending_keys, subset_df in subsets.items()
            if key in pending_keys
        }
    joined_df = reduce(DataFrame.unionByName, subsets.values())
    for key, lookup_df in small_lookups.items():
        joined_df = _join(joined_df, lookup_df, [key], "left", broadcast=True)
    return joined_df.select(*map(quoted, output_cols))


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, on), on, "left_semi", null_safe=null_safe
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, on), on, "left_anti", null_safe=null_safe
    )


def semi_join_with_pushdown(
    source_df: DataFrame,
    keys_df: DataFrame,
    on: Keys,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`semi_join`, but use predicate pushdown to skip data in files sorted by the first join key."""
    pruned_df = (
        source_df
        if is_small(source_df)
        else _apply_pushdown_filter(source_df, keys_df, key_list(on)[0])
    )
    return lookup_join(
        pruned_df,
        _distinct_keys(keys_df, on),
        on,
        "left_semi",
        keys_like=keys_like,
        sparse=True,
    )


def find_hot_keys(df: DataFrame, on: Keys) -> list[int]:
    """Return the hashes of all keys that would fill about a quarter of a shuffle partition or more.

    Scans the key columns once and feeds a sample into a fixed-size sketch. No rows are shuffled.
    """
    top_k = min(4 * shuffle_partitions(df), MAX_HOT_KEYS)
    hashes_df = _sample(df.selectExpr(f"{_key_hash(key_list(on))} AS key_hash"))
    top_counts, sample_size = hashes_df.selectExpr(
        f"approx_top_k(key_hash, {top_k}, {8 * top_k})", "count(*)"
    ).first()
    return [key_hash for key_hash, count in top_counts if count * top_k >= sample_size]


def has_hot_key(df: DataFrame, on: Keys) -> Column:
    """Return whether a row's key is one of those detected by :func:`find_hot_keys`."""
    return expr(_is_hot(key_list(on), find_hot_keys(df, on)))


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(
        min(max(SAMPLE_BYTES / (input_bytes(df) + 1), MIN_SAMPLE_FRACTION), 1.0), seed=0
    )


def _apply_pushdown_filter(
    source_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Apply a pushdown filter that keeps a superset of the rows whose ``key`` exists in ``keys_df``."""
    if not isinstance(keys_df.schema[key].dataType, StringType | IntegralType):
        return source_df
    key_col = col(quoted(key))
    values = [
        value
        for (value,) in keys_df.select(key_col)
        .dropna()
        .distinct()
        .take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) <= MAX_IN_LIST_KEYS:
        return source_df.filter(key_col.isin(values))
    return source_df.filter(
        key_col.between(*keys_df.agg(F.min(key_col), F.max(key_col)).first())
    )


def _salt(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], hot_key_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows with hot keys, and replicate their ``lookup_df`` rows once per salt.

    The salt combines a hash of the row's values, which spreads a key that an earlier shuffle left in one partition,
    with the partition ID, which separates exact duplicates. Unlike a random salt, it is deterministic across
    task retries.
    """
    num_salts = shuffle_partitions(df)
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _DETERMINISTIC_KEY_TYPES)
    ]
    salt = f"pmod(xxhash64({', '.join(['0', *hash_cols])}) % {num_salts} + spark_partition_id(), {num_salts})"
    is_hot = _is_hot(keys, hot_key_hashes)
    return (
        df.selectExpr("*", f"if({is_hot}, int({salt}), 0) AS _salt"),
        lookup_df.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
        ),
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_key_hashes: list[int],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    return _join(
        *_salt(df, lookup_df, keys, hot_key_hashes), [*keys, "_salt"], how, null_safe
    ).drop("_salt")


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool = False,
    broadcast: bool = False,
) -> DataFrame:
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    right_df = lookup_df.withColumnsRenamed(aliases)
    joined_df = df.join(
        F.broadcast(right_df) if broadcast else right_df, expr(condition), how
    )
    return joined_df.drop(*aliases.values())


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*map(quoted, key_list(on))).distinct()


def _is_hot(keys: list[str], hot_key_hashes: list[int]) -> str:
    return (
        f"{_key_hash(keys)} IN ({', '.join(map(str, hot_key_hashes))})"
        if hot_key_hashes
        else "false"
    )


def _key_hash(keys: list[str]) -> str:
    """Build a SQL expression that hashes the keys as strings, so that equal int and bigint keys match."""
    return (
        "xxhash64(" + ", ".join(f"CAST({quoted(key)} AS string)" for key in keys) + ")"
    )
