"""Find near-duplicate vectors by exact cosine similarity, using tiles along the principal components.

Unit vectors are rotated so that the leading dimensions carry most of their energy, sorted along those
dimensions and partitioned into tiles. Two tiles are compared only if their bounding boxes are close enough.
Dot products accumulate the leading dimensions first. By Cauchy-Schwarz the rest can add no more than the
product of the two suffix norms, so a pair is pruned as soon as it cannot reach the threshold. The remaining
candidates are verified in double precision on the original values, so no match is missed.

Tiles are written once to the shared folder and read by the tasks that need them; only the list of tile pairs
is shuffled. A task emits degrees and one edge per vector, never the full set of matching pairs.
Pruning depends on the data: if vectors are spread uniformly over all directions, most tile pairs remain.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise, product
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    mode,
    sequence,
    size,
)

from tillwright import scratch
from tillwright.llm import tasks
from tillwright.llm.arrays import find_runs, merge_components
from tillwright.llm.components import components
from tillwright.llm.keyed import deduplicate_id_values
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import running_total
from tillwright.operators.sizes import shuffle_partitions

# Cumulative energy fractions at which the upper bound is checked.
ENERGY_THRESHOLDS = (0.45, 0.7, 0.9)
BOX_DIMENSIONS = 8
# Tiles are compared in blocks of this many rows. Once few candidates remain in a block, they are evaluated per pair.
BLOCK_ROWS = 512
SPARSE_DENSITY_THRESHOLD = 1 / 64
TILE_PAIRS_PER_TASK = 256
# Margin for rounding error, since pruning uses single precision.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Basis:
    """The principal axes for vectors of one length, and the dimension counts at which to check the upper bound."""

    axes: np.ndarray
    stops: tuple[int, ...]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize vectors and rotate them into this basis. Other lengths are not rotated, which only weakens pruning."""
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            normalized @ self.axes if vectors.shape[1] == len(self.axes) else normalized
        )


class Tile(NamedTuple):
    """Distinct vectors of the same length, each with its smallest id and its occurrence count."""

    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray

    def rows(self, start: int) -> Tile:
        """Return the block of up to ``BLOCK_ROWS`` rows beginning at ``start``."""
        return Tile(*(column[start : start + BLOCK_ROWS] for column in self))


def find_near_duplicate_vectors(
    vectors: DataFrame, *, threshold: float = 0.9, tile_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Two vectors are linked if their cosine similarity is at least
    ``threshold``. A component is identified by its smallest id, and that vector is the one kept.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links. Vectors of
    different lengths are never linked. Identical vectors are linked. Rows with a null id are dropped, the rest
    are deduplicated by id, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    spark = vectors.sparkSession
    df = deduplicate_id_values(vectors, "vec_id", "embedding").withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = "struct(xxhash64(embedding) AS low, xxhash64(size(embedding), embedding) AS high)"
    df = df.withColumn("digest", expr(f"if({is_valid}, {digest}, null)"))
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE

    with tasks.workspace(spark, "near-vectors") as workspace:
        distinct_vectors = workspace.store(
            df.dropna(subset="digest")
            .groupBy("digest", size("embedding").alias("length"), "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        basis = tasks.share(spark, _compute_principal_axes(distinct_vectors))
        tiles = workspace.store(
            _write_tiles(distinct_vectors, basis, radius, tile_rows, workspace.folder)
        )
        pairs = workspace.store(_find_candidate_tile_pairs(tiles, radius))
        num_partitions = max(
            shuffle_partitions(pairs), pairs.count() // TILE_PAIRS_PER_TASK
        )
        pairs = pairs.repartitionByRange(
            num_partitions, "file", "other_file"
        ).sortWithinPartitions("file")
        compare = partial(_compare_tiles, basis, threshold)
        edges = workspace.store(
            tasks.map_arrow_batches(
                pairs, compare, "first long, second long, links long"
            )
        )

        degrees = edges.groupBy(col("first").alias("node")).agg(
            F.sum("links").alias("links")
        )
        labelled = distinct_vectors.join(degrees, "node", "left").join(
            components(edges, workspace), "node", "left"
        )
        results = labelled.selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, node) AS component",
        )
        return scratch.checkpoint(
            lookup_join(
                df.drop("embedding"),
                workspace.store(results.filter("links > 0")),
                "digest",
            ).selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
                "coalesce(component, vec_id) = vec_id AS kept",
            )
        )


def find_similar_pairs(
    block: Tile, other_block: Tile, stops: tuple[int, ...], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs from two blocks whose cosine similarity is at least ``threshold``."""
    left, right = block.rotated, other_block.rotated
    stages = pairwise([0, *(stop for stop in stops if stop < left.shape[1])])
    cutoff = np.float32(threshold - _TOLERANCE)

    def suffix_norms(stop: int) -> list[np.ndarray]:
        return [np.linalg.norm(side[:, stop:], axis=1) for side in (left, right)]

    partial_dots = np.float32(0)
    for start, stop in stages:
        partial_dots = left[:, start:stop] @ right[:, start:stop].T + partial_dots
        candidates = np.flatnonzero(
            np.outer(*suffix_norms(stop)) + partial_dots >= cutoff
        )
        if len(candidates) <= SPARSE_DENSITY_THRESHOLD * partial_dots.size:
            break
    else:
        norm_products = np.outer(
            np.linalg.norm(block.exact, axis=1),
            np.linalg.norm(other_block.exact, axis=1),
        )
        return np.nonzero(
            block.exact @ other_block.exact.T / norm_products >= threshold
        )

    (rows, columns), partial_dots = (
        np.divmod(candidates, len(right)),
        partial_dots.reshape(-1)[candidates],
    )
    for start, stop in stages:
        partial_dots = partial_dots + np.einsum(
            "ij,ij->i", left[rows, start:stop], right[columns, start:stop]
        )
        left_norms, right_norms = suffix_norms(stop)
        candidates = left_norms[rows] * right_norms[columns] + partial_dots >= cutoff
        rows = rows[candidates]
        columns = columns[candidates]
        partial_dots = partial_dots[candidates]
    left_exact = block.exact[rows]
    right_exact = other_block.exact[columns]
    norm_products = np.linalg.norm(left_exact, axis=1) * np.linalg.norm(
        right_exact, axis=1
    )
    is_match = (
        np.einsum("ij,ij->i", left_exact, right_exact) / norm_products >= threshold
    )
    return rows[is_match], columns[is_match]


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two, which is exact and keeps squares in range."""
    vectors = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_principal_axes(distinct_vectors: DataFrame) -> Basis:
    """Compute the eigenvectors of the second-moment matrix of all unit vectors of the most common length."""
    length = distinct_vectors.agg(mode("length", deterministic=True)).first()[0] or 1

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        moments = np.zeros((length, length))
        for vectors in map(_to_scaled_matrix, batches):
            moments += vectors.T @ (
                vectors / np.square(vectors).sum(axis=1, keepdims=True)
            )
        cells = np.flatnonzero(np.tril(moments))
        yield cells, moments.reshape(-1)[cells]

    embeddings = distinct_vectors.filter(col("length") == length).select("embedding")
    partials = tasks.map_arrow_batches(
        embeddings, compute_second_moments, "cell long, value double"
    )
    cells, values = tasks.to_numpy_columns(
        partials.groupBy("cell").agg(F.sum("value").alias("sum")).toArrow(),
        "cell",
        "sum",
    )
    moments = np.eye(length)
    moments.reshape(-1)[cells] += values
    eigenvalues, axes = np.linalg.eigh(moments)
    stops = (
        np.searchsorted(
            np.cumsum(eigenvalues[::-1]) / eigenvalues.sum(), ENERGY_THRESHOLDS
        )
        + 1
    )
    return Basis(axes[:, ::-1].copy(), tuple(np.unique(stops).tolist()))


def _write_tiles(
    distinct_vectors: DataFrame,
    basis: Broadcast,
    radius: float,
    tile_rows: int,
    folder: str,
) -> DataFrame:
    """Write the tiles and return each one's ``file``, vector ``length`` and bounding box (``low``, ``high``)."""

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in (batch.sort_by("length") for batch in batches):
            for rows in find_runs(batch["length"].to_numpy()):
                pc1, pc2, pc3 = np.pad(
                    basis.value.rotate(_to_scaled_matrix(batch[rows])), ((0, 0), (0, 2))
                ).T[:3]
                yield *batch[rows].columns, np.floor(2 * pc1 / radius), np.floor(
                    2 * pc2 / radius
                ), pc3.copy()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch(batches, tile_rows):
            for rows in find_runs(batch["length"].to_numpy()):
                exact = _to_scaled_matrix(batch[rows])
                rotated = basis.value.rotate(exact)
                buffer = io.BytesIO()
                path = f"{folder}/tiles/{uuid4().hex}.npz"
                np.savez(
                    buffer,
                    *tasks.to_numpy_columns(batch[rows], "node", "copies"),
                    exact,
                    rotated.astype(np.float32),
                )
                with tasks.open_output(path) as file:
                    file.write(buffer.getbuffer())
                leading_dims = rotated[:, :BOX_DIMENSIONS]
                yield [path], [exact.shape[1]], [leading_dims.min(axis=0)], [
                    leading_dims.max(axis=0)
                ]

    sort_keys = ["length", "first", "second", "third", "node"]
    schema = "node long, copies long, length int, embedding array<double>, first double, second double, third double"
    keyed = tasks.map_arrow_batches(
        distinct_vectors.select("node", "copies", "length", "embedding"),
        add_sort_keys,
        schema,
    )
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return tasks.map_arrow_batches(
        ordered,
        write_partition,
        "file string, length int, low array<double>, high array<double>",
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: float) -> DataFrame:
    """Pair each tile with itself and with every later tile whose bounding box is within ``radius`` of its own.

    Tiles are numbered along the first axis, so each tile's candidates fall in a known index range.
    """
    tiles = tiles.withColumn("slab", floor(col("low")[0] * (8 / radius)))
    numbered = scratch.checkpoint(
        running_total(tiles, ["length", "slab", "file"], lit(1))
    )
    slab_ends = numbered.groupBy("length", "slab").agg(F.max("place").alias("last"))
    slabs_in_range = explode(
        sequence("slab", floor((col("high")[0] + radius) * (8 / radius)))
    )
    ranges = (
        numbered.withColumn("slab", slabs_in_range)
        .join(slab_ends, ["length", "slab"])
        .groupBy("file", "low", "high", "place")
        .agg(F.max("last").alias("last"))
    )
    other_tiles = numbered.selectExpr(
        "place", "file AS other_file", "low AS other_low", "high AS other_high"
    )
    pairs = ranges.withColumn("place", explode(sequence("place", "last"))).join(
        other_tiles, "place"
    )
    gaps = "transform(low, (edge, i) -> greatest(edge - other_high[i], other_low[i] - high[i], 0D))"
    distance = expr(
        f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap, total -> sqrt(total))"
    )
    return pairs.filter(distance <= radius).select("file", "other_file")


def _compare_tiles(
    basis: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """For each tile pair, yield every matched vector's id, its local component root and its matching row count."""

    @lru_cache(2)
    def load_tile(path: str) -> Tile:
        with tasks.open_input(path) as file:
            return Tile(*np.load(io.BytesIO(file.read())).values())

    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        left = load_tile(pair["file"])
        right = load_tile(pair["other_file"])
        offset = 0 if left is right else len(left.ids)
        ids = np.concatenate([left.ids, right.ids])
        copies = np.concatenate([left.copies, right.copies])
        labels = np.arange(len(ids))
        degrees = np.zeros(len(ids), np.int64)
        for left_start, right_start in product(
            range(0, len(left.ids), BLOCK_ROWS), range(0, len(right.ids), BLOCK_ROWS)
        ):
            if left_start <= right_start + offset:
                src, dst = find_similar_pairs(
                    left.rows(left_start),
                    right.rows(right_start),
                    basis.value.stops,
                    threshold,
                )
                src = src + left_start
                dst = dst + right_start + offset
                src, dst = src[src < dst], dst[src < dst]
                np.add.at(degrees, src, copies[dst])
                np.add.at(degrees, dst, copies[src])
                labels = merge_components(labels, src, dst)
        matched = np.flatnonzero(degrees)
        yield ids[matched], ids[labels[matched]], degrees[matched]
