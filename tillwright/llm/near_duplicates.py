"""Detect near-duplicate documents with HyperMinHash LSH and verify them against their full shingle sets.

1. Documents with identical shingle sets are deduplicated, so each distinct set is processed once.
2. The compressed registers are split into bands. A *candidate* shares enough bands with other documents;
   only candidate texts are re-read and shuffled.
3. Each candidate is compared with the leaders of its buckets. This connects a large group of near
   duplicates with work linear in the group size.
4. In buckets that still contain multiple groups, all cross-group pairs are compared in tiles of bounded
   size. No edge between groups is lost, and pairs within a group are never enumerated.

Each comparison filters on the collision-corrected estimate before computing the exact intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillwright import scratch
from tillwright.llm import hyperminhash, tasks
from tillwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    find_runs,
)
from tillwright.llm.components import components, to_star_edges
from tillwright.llm.hyperminhash import NUM_BANDS, NUM_BUCKETS, SimilarityCriteria
from tillwright.llm.keyed import deduplicate_id_values, join_by_id, exclude_ids
from tillwright.operators.joins import lookup_join

# Maximum number of leaders each candidate is compared with first. Remaining pairs are checked in the final step.
MAX_LEADER_CANDIDATES = 2
# Target shingles per tile. Each document counts as at least MIN_WEIGHT, which also bounds documents per tile.
TILE_SHINGLES = 500_000
MIN_WEIGHT = 1_000
PAIRS_PER_STEP = 4096


def near_duplicates(
    documents: DataFrame, *, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are connected if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``. Each connected
    component is identified by its smallest id, and only that document is kept.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no shingles
    and never match, even each other. Rows with null ids are dropped, rows sharing an id count once, and
    empty input produces empty output.
    """
    rule = SimilarityCriteria(percent, shingle_words)
    documents = deduplicate_id_values(documents)
    with tasks.workspace(documents.sparkSession, "near-duplicates") as workspace:
        schema = "n_shingles long, digest binary, registers binary"
        sketches = workspace.store(
            tasks.map_texts(documents, partial(_sketch, rule), schema)
        )
        distinct_sets = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("registers").alias("registers"),
            )
        )
        candidates = workspace.store(
            join_by_id(
                documents,
                workspace.store(_find_candidate_sets(distinct_sets, rule, workspace)),
            )
        )

        groups = components(
            _verify_candidates(
                _generate_leader_pairs(candidates, workspace), candidates, rule
            ),
            workspace,
        )
        cross_edges = _verify_candidates(
            _generate_cross_group_pairs(groups, candidates, rule, workspace),
            candidates,
            rule,
        )
        groups = components(cross_edges.union(groups), workspace).toDF(
            "doc_id", "component"
        )

        duplicate_sets = distinct_sets.join(groups, "doc_id", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        labels = workspace.store(
            duplicate_sets.select(
                "digest", coalesce("component", "doc_id").alias("component")
            )
        )
        component = coalesce("component", "doc_id")
        return scratch.checkpoint(
            lookup_join(sketches, labels, "digest").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`near_duplicates` does not mark as ``kept``, preserving all columns."""
    return exclude_ids(
        documents, near_duplicates(documents, **options).filter("NOT kept")
    )


def _sketch(rule: SimilarityCriteria, texts: list[bytes]) -> tasks.Columns:
    shingles, offsets = hyperminhash.build_shingle_sets(texts, rule.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingle_set.tobytes())
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return (
        np.diff(offsets),
        digests,
        [row.tobytes() for row in hyperminhash.sketch(shingles, offsets)],
    )


def _find_candidate_sets(
    distinct_sets: DataFrame, rule: SimilarityCriteria, workspace: tasks.Workspace
) -> DataFrame:
    """Return the shingle sets that share enough bands with others, along with their shared ``buckets``.

    The low bits of a bucket id encode its band index.
    """
    bands = distinct_sets.select(
        "doc_id",
        "registers",
        explode(sequence(lit(0), lit(NUM_BANDS - 1))).alias("band"),
    )
    members = bands.selectExpr(
        "doc_id",
        f"xxhash64(substring(registers, 8 * band + 1, 8)) & -{NUM_BANDS} | band AS bucket",
    )
    shared_buckets = workspace.store(
        members.groupBy("bucket").count().filter("count > 1")
    )
    by_doc = lookup_join(members, shared_buckets, "bucket", "inner").groupBy("doc_id")
    candidates = by_doc.agg(
        collect_list("bucket").alias("buckets"),
        F.sum(ceil(log2("count"))).alias("pull"),
    )
    return candidates.filter(size("buckets") >= rule.min_bands).join(
        distinct_sets.select(
            "doc_id",
            "n_shingles",
            "registers",
            greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight"),
        ),
        "doc_id",
    )


def _generate_leader_pairs(
    candidates: DataFrame, workspace: tasks.Workspace
) -> DataFrame:
    """Pair each candidate with the most frequent leaders of its buckets.

    A bucket's leader is the member whose buckets are largest overall (highest ``pull``). In a group of
    variants, this is the original document.
    """
    members = candidates.select("doc_id", "pull", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        max_by("doc_id", struct("pull", "doc_id")).alias("leader")
    )
    with_leader = lookup_join(members, workspace.store(leaders), "bucket")
    leader_counts = (
        with_leader.filter("doc_id != leader").groupBy("doc_id", "leader").count()
    )
    top_leaders = F.slice(
        sort_array(collect_list(struct("count", "leader")), asc=False),
        1,
        MAX_LEADER_CANDIDATES,
    )
    leaders_by_doc = leader_counts.groupBy("doc_id").agg(
        top_leaders["leader"].alias("leaders")
    )

    num_tiles = candidates.agg(_tile_count(F.sum("weight"))).first()[0] or 1
    tile_members = leaders_by_doc.selectExpr(
        f"pmod(xxhash64(doc_id), {num_tiles}) AS tile",
        "leaders",
        "posexplode(array_prepend(leaders, doc_id)) AS (place, doc_id)",
    )
    partners = flatten(collect_list(when(col("place") == 0, col("leaders"))))
    return tile_members.groupBy("tile", "doc_id").agg(partners.alias("partners"))


def _generate_cross_group_pairs(
    groups: DataFrame,
    candidates: DataFrame,
    rule: SimilarityCriteria,
    workspace: tasks.Workspace,
) -> DataFrame:
    """Generate all cross-group pairs that share enough bands and pass the estimated similarity filter.

    Each bucket is hash-partitioned into blocks (``lane``), with separate blocks for its largest group.
    A tile is a pair of blocks, at most one of which belongs to that group.
    """
    with_group = candidates.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    members = with_group.selectExpr(
        "doc_id",
        "coalesce(group, doc_id) AS group",
        "weight",
        "explode(buckets) AS bucket",
    )
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = group_weights.groupBy("bucket").agg(
        max_by("group", struct("weight", "group")).alias("largest"),
        _tile_count(F.max("weight")).alias("inner"),
        _tile_count(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    block_expr = "if(group = largest, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer))"
    assignment = expr(
        f"struct(bucket, {block_expr} AS lane, outer + if(group = largest, 0, inner) AS rivals)"
    )
    buckets = candidates.select(explode("buckets").alias("bucket"))
    block_assignments = (
        lookup_join(
            members,
            workspace.store(bucket_stats.filter("outer > 0")),
            "bucket",
            "inner",
            keys_like=buckets,
        )
        .groupBy("doc_id", "group")
        .agg(collect_list(assignment).alias("seats"))
        .filter(size("seats") >= rule.min_bands)
    )

    passthrough_cols = ["doc_id", "group", "n_shingles", "registers"]
    tiles = (
        block_assignments.join(candidates, "doc_id")
        .select(*passthrough_cols, inline("seats"))
        .withColumn("rival", expr("explode(sequence(0, rivals - 1))"))
        .selectExpr(
            *passthrough_cols,
            f"bucket & {NUM_BANDS - 1} AS band",
            "xxhash64(bucket, least(lane, rival), greatest(lane, rival)) AS tile",
            "int(sign(lane - rival)) AS side",
        )
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            _screen(rule, batch) for batch in tasks.rebatch_by_group(batches, "tile")
        )

    return tasks.map_arrow_batches(
        sorted_tiles, screen_batches, "tile long, doc_id long, partners array<long>"
    )


def _screen(rule: SimilarityCriteria, rows: pa.RecordBatch) -> tasks.Columns:
    """Compare sketches in a batch of complete tiles. Each pair is emitted only for its first matching band."""
    ids, groups, sizes, tiles, sides, band_ids = tasks.to_numpy_columns(
        rows, "doc_id", "group", "n_shingles", "tile", "side", "band"
    )
    registers = _unpack_registers(rows)
    bands = registers.view("<u8")
    # Pair lower-block rows with the upper block, which sorts last. In a single-block tile, pair with all later rows.
    indices = np.arange(len(ids))
    ends = np.searchsorted(tiles, tiles, "right")
    upper_cumsum = np.cumsum(sides >= 0)
    num_pairs = np.where(sides <= 0, upper_cumsum[ends - 1] - upper_cumsum, 0)

    plausible_pairs = []
    for chunk in find_runs(np.cumsum(num_pairs) // PAIRS_PER_STEP):
        left = np.repeat(indices[chunk], num_pairs[chunk])
        right = concat_ranges((ends - num_pairs)[chunk], num_pairs[chunk])
        band_mask = np.packbits(bands[left] == bands[right], bitorder="little").view(
            "<u8"
        )
        is_eligible = (
            np.bitwise_count((band_mask - 1) & ~band_mask) == band_ids[left]
        ) & (np.bitwise_count(band_mask) >= rule.min_bands)
        pairs = np.stack([left, right])[
            :, is_eligible & (groups[left] != groups[right])
        ]
        plausible_pairs.append(pairs[:, rule.plausible(registers, sizes, *pairs)])
    left, right = np.hstack(plausible_pairs)

    paired_rows = np.union1d(left, right)
    partners = tasks.to_list_array(
        ids[right],
        lengths_to_offsets(np.bincount(left, minlength=len(ids))[paired_rows]),
    )
    return tiles[paired_rows], ids[paired_rows], partners


def _verify_candidates(
    pairs: DataFrame, candidates: DataFrame, rule: SimilarityCriteria
) -> DataFrame:
    """Verify candidate pairs and return edges with the same connected components as the confirmed pairs.

    Each text is shuffled once per tile.
    """
    tiles = pairs.join(
        candidates.select("doc_id", "n_shingles", "registers", "text"), "doc_id"
    )
    tiles = tiles.withColumn("text", make_valid_utf8("text").cast("binary"))
    return tasks.map_arrow_groups(
        tiles, ["tile"], partial(_verify_tile, rule), "first long, second long"
    )


def _verify_tile(rule: SimilarityCriteria, tile: pa.Table) -> tasks.Columns:
    tile = tile.sort_by("doc_id")
    ids, sizes = tasks.to_numpy_columns(tile, "doc_id", "n_shingles")
    partners = tile["partners"].combine_chunks()
    left = partners.value_parent_indices().to_numpy()
    right = np.searchsorted(ids, partners.flatten().to_numpy())
    is_plausible = rule.plausible(_unpack_registers(tile), sizes, left, right)
    left = left[is_plausible]
    right = right[is_plausible]

    shingles, offsets = hyperminhash.build_shingle_sets(
        tile["text"].to_pylist(), rule.shingle_words
    )
    intersection_sizes = np.zeros(len(left), np.int64)
    for run in find_runs(left):
        left_row, right_rows = left[run.start], right[run]
        left_set = shingles[offsets[left_row] : offsets[left_row + 1]]
        right_sets = shingles[concat_ranges(offsets[right_rows], sizes[right_rows])]
        is_shared = (
            left_set[
                np.minimum(np.searchsorted(left_set, right_sets), len(left_set) - 1)
            ]
            == right_sets
        )
        intersection_sizes[run] = sum_segments(
            is_shared.astype(np.int64), lengths_to_offsets(sizes[right_rows])
        )
    is_similar = 100 * intersection_sizes >= rule.percent * (
        sizes[left] + sizes[right] - intersection_sizes
    )
    return to_star_edges(ids[left[is_similar]], ids[right[is_similar]])


def _unpack_registers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(
        -1, NUM_BUCKETS
    )


def _tile_count(weight: Column) -> Column:
    return ceil(weight / TILE_SHINGLES)
