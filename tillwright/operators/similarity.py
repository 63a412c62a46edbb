"""An exact edit-distance self-join that avoids all-pairs comparison in large blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwright import scratch
from tillwright.operators.joins import Keys, key_list
from tillwright.operators.pairs import bundle, pairs_across, pairs_between, pairs_inside
from tillwright.operators.sieve import find_duplicate_candidates

# Blocks of up to this many rows are compared pairwise, which is cheaper than generating signatures.
MAX_SMALL_BLOCK_SIZE = 64
# Texts up to this length use deletion variants as signatures; their number grows quadratically with length.
SHORT_TEXT_LENGTH = 32
# A text can have hundreds of signatures, so limit the texts per task when generating or counting them.
TEXTS_PER_TASK = 2000


def find_similar_pairs(
    rows: DataFrame, blocking_keys: Keys, item: Column, text: Column, max_edits: int
) -> DataFrame:
    """Find all row pairs within a block whose non-null ``text`` differs by at most ``max_edits`` code point edits.

    Returns their ``item`` values as ``first`` < ``second``, and the ``distance``. Items must be unique
    within a block; a pair that shares several blocks is returned once per block.
    """
    members_df = rows.select(
        struct(*key_list(blocking_keys)).alias("block"),
        struct(item.alias("item"), text.alias("text")).alias("member"),
    )
    bundles_df = bundle(members_df, "block", "member", MAX_SMALL_BLOCK_SIZE)
    candidates_df = pairs_inside(bundles_df.filter(col("parts") == 1))
    large_blocks_df = bundles_df.filter(col("parts") > 1)
    if not large_blocks_df.isEmpty():
        candidates_df = candidates_df.union(
            _find_pairs_in_large_blocks(large_blocks_df, max_edits)
        )
    distances_df = candidates_df.select(
        col("first.item").alias("first"),
        col("second.item").alias("second"),
        _edit_distance(max_edits).alias("distance"),
    )
    return distances_df.filter(col("distance") >= 0)


def _find_pairs_in_large_blocks(
    large_blocks_df: DataFrame, max_edits: int
) -> DataFrame:
    """Find similar member pairs in large blocks, computing signatures and comparisons once per distinct text."""
    members_df = large_blocks_df.select("block", explode("items").alias("member"))
    keyed_df = members_df.select(
        struct("block", "member.text").alias("spelling"), "member"
    )
    text_groups_df = bundle(keyed_df, "spelling", "member", MAX_SMALL_BLOCK_SIZE)

    buckets_df = bundle(
        _shared_buckets(text_groups_df.select("spelling").distinct(), max_edits),
        "bucket",
        "spelling",
        MAX_SMALL_BLOCK_SIZE,
    )
    candidates_df = pairs_inside(buckets_df).union(pairs_across(buckets_df, "bucket"))
    matches_df = candidates_df.filter(
        (col("first.block") == col("second.block")) & (_edit_distance(max_edits) >= 0)
    ).distinct()
    group_pairs_df = matches_df.join(
        text_groups_df.selectExpr("spelling AS first", "items"), "first"
    ).join(text_groups_df.selectExpr("spelling AS second", "items AS others"), "second")
    return (
        pairs_inside(text_groups_df)
        .union(pairs_across(text_groups_df, "spelling"))
        .union(pairs_between(group_pairs_df))
    )


def _shared_buckets(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign a ``bucket`` to each signature of each ``spelling``, dropping nearly all singleton buckets."""
    texts_df, metrics = scratch.checkpoint_and_measure(texts_df, rows=count("*"))
    num_partitions = metrics["rows"] // TEXTS_PER_TASK + 1
    signatures = explode(_signatures(col("spelling.text"), max_edits))
    signatures_df = texts_df.repartition(
        num_partitions, xxhash64("spelling")
    ).withColumn("signature", signatures)
    buckets_df = signatures_df.select(
        "spelling", xxhash64("spelling.block", "signature").alias("bucket")
    )
    return scratch.checkpoint(
        find_duplicate_candidates(buckets_df, ["bucket"], num_partitions)
    )


def _edit_distance(max_edits: int) -> Column:
    """Return the Levenshtein distance between the ``first`` and ``second`` texts, or -1 if above ``max_edits``."""
    return levenshtein("first.text", "second.text", max_edits)


def _signatures(text: Column, max_edits: int) -> Column:
    """Generate signatures such that any two texts within ``max_edits`` share at least one.

    Texts near ``SHORT_TEXT_LENGTH`` get both deletion variants and alphabet slices.
    """
    length = F.length(text)
    empty_array = array().cast("array<string>")
    return concat(
        when(
            length <= SHORT_TEXT_LENGTH, _deletion_variants(text, max_edits)
        ).otherwise(empty_array),
        when(
            length > SHORT_TEXT_LENGTH - max_edits, _alphabet_slices(text, max_edits)
        ).otherwise(empty_array),
    )


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Generate all variants of ``text`` with up to ``max_edits`` characters deleted.

    Two similar texts share a variant, because deleting the edited characters makes them equal.
    """

    def delete_one_char(variant: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(variant) + 1),
            lambda position: overlay(variant, lit(""), position, 1),
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _alphabet_slices(text: Column, max_edits: int) -> Column:
    """Hash the alphabet into ``2 * max_edits + 1`` slices and return the subsequence of ``text`` for each.

    An edit affects at most two slices, so two texts within ``max_edits`` agree on at least one slice.
    """
    num_slices = 2 * max_edits + 1
    characters = regexp_extract_all(text, lit("(?s)."), 0)

    def build_slice_signature(slice_id: Column) -> Column:
        slice_characters = F.filter(
            characters,
            lambda character: pmod(F.hash(character), num_slices) == slice_id,
        )
        return concat(slice_id.cast("string"), array_join(slice_characters, ""))

    return transform(sequence(lit(0), lit(num_slices - 1)), build_slice_signature)
