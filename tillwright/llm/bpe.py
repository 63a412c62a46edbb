"""Byte-pair encoding that reuses the chunks which documents share, and decoding.

A rolling hash cuts each text into chunks by content, so a passage is cut alike wherever it occurs. Chunks
are counted over the whole corpus; those that recur are encoded once and handed to every task. A document's
ids are those of its chunks, strung together. As a cut may fall inside a word, the text around each join is
then encoded again, in ever wider windows, until that changes nothing.

The texts of a large corpus are not shuffled, which would cost more than encoding them. So the table of
shared chunks has a size limit, and a chunk that is not in it is encoded by the task that meets it. The ids
are the same either way. They are packed as described in :mod:`tillwright.llm.vocabulary`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, log2
from xxhash import xxh3_64_intdigest

from tillwright import scratch
from tillwright.llm import tasks
from tillwright.llm.arrays import GOLDEN_GAMMA, HashSet, lengths_to_offsets, cut
from tillwright.llm.vocabulary import Vocabulary
from tillwright.llm.words import sliding_int_view
from tillwright.operators.sizes import is_small

# A cut falls about every 256 bytes, and never within 32 bytes of the last possible one.
MEAN_CHUNK_BYTES = 256
MIN_CHUNK_BYTES = 32
CHUNK_CACHE_BYTES = 8 << 20


class ChunkCache:
    """The packed ids of some chunks, by the chunks' digests. Their text is not kept, since the ids spell it."""

    def __init__(self, digests: Sequence[int] = (), ids: Sequence[bytes] = ()):
        digests, places = np.unique(
            np.array(digests, np.int64).view(np.uint64), return_index=True
        )
        self._digests = digests
        self._ids = b"".join([ids[place] for place in places])
        self._bounds = lengths_to_offsets([len(ids[place]) for place in places])

    def among(
        self, chunks: Sequence[bytes], vocabulary: Vocabulary
    ) -> dict[bytes, bytes]:
        """The ids of those of the chunks that are shared."""
        digests = _digests(chunks)
        firsts, lasts = (
            np.searchsorted(self._digests, digests, side) for side in ("left", "right")
        )
        found = np.flatnonzero(firsts < lasts)
        ids = cut(self._ids, self._bounds[firsts[found]], self._bounds[lasts[found]])
        return dict(zip(vocabulary.spell(ids), ids, strict=True))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    shared_bytes: int = CHUNK_CACHE_BYTES,
) -> DataFrame:
    """Per row: ``doc_id`` and the packed ``token_ids`` of its whole text.

    ``shared_bytes`` bounds the text of the shared chunks. A null or empty text has no ids. The spelling of
    a special token in a text becomes that token. Repeated rows and null ids are passed on as they are.
    """
    encoder, _ = _build_encoder(documents, vocabulary, shared_bytes)
    return tasks.map_texts(
        _repartition_if_small(documents),
        lambda texts: [encoder(texts)],
        "token_ids binary",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row: ``doc_id`` and the ``text`` of its packed ``token_ids``, special tokens included.

    Null gives an empty text. Unknown ids are skipped, and broken characters become U+FFFD.
    """
    shared = tasks.share(encoded.sparkSession, vocabulary)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            (batch["doc_id"], shared.value.decode(batch["token_ids"].to_pylist()))
            for batch in batches
        )

    ids = encoded.select("doc_id", coalesce("token_ids", lit(b"")).alias("token_ids"))
    return tasks.map_arrow_batches(ids, spell, "doc_id long, text string")


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    shared_bytes: int = CHUNK_CACHE_BYTES,
) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass: ``doc_id``, ``token_ids`` and the ``decoded`` text."""
    encoder, shared = _build_encoder(documents, vocabulary, shared_bytes)

    def both_ways(texts: list[bytes]) -> tasks.Columns:
        ids = encoder(texts)
        return ids, shared.value.decode(ids)

    return tasks.map_texts(
        _repartition_if_small(documents), both_ways, "token_ids binary, decoded string"
    )


def find_chunk_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of several texts start and end. A cut depends only on the bytes just before it."""
    # The last eight bytes, read as a number, roll on by one byte at a time; the product spreads them.
    rolling = sliding_int_view(data, "<u8")[:-1] * GOLDEN_GAMMA
    cuts = np.flatnonzero(rolling < (1 << 64) // MEAN_CHUNK_BYTES) + 8
    cuts = cuts[np.frombuffer(data, np.uint8)[cuts] >> 6 != 2]
    cuts = cuts[
        cuts - text_bounds[np.searchsorted(text_bounds, cuts, "right") - 1]
        >= MIN_CHUNK_BYTES
    ]
    return np.union1d(cuts[np.diff(cuts, prepend=0) >= MIN_CHUNK_BYTES], text_bounds)


def split_into_chunks(texts: Sequence[bytes]) -> list[bytes]:
    """The chunks of all texts, in order."""
    data = b"".join(texts)
    bounds = find_chunk_bounds(data, lengths_to_offsets(list(map(len, texts))))
    return cut(data, bounds[:-1], bounds[1:])


def build_chunk_cache(
    documents: DataFrame, vocabulary: Broadcast, limit: int
) -> ChunkCache:
    """The corpus's most frequent recurring chunks, up to ``limit`` bytes of their text."""

    def count(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        for _, texts in slices:
            counts = Counter(
                chunk
                for chunk in split_into_chunks(texts)
                if len(chunk) >= MIN_CHUNK_BYTES
            )
            yield _digests(counts), list(map(len, counts)), list(counts.values())

    counts = tasks.map_text_partitions(
        documents, count, "digest long, size int, times long"
    )
    totals = counts.groupBy("digest", "size").agg(F.sum("times").alias("times"))
    recurring = scratch.checkpoint(
        totals.filter((col("times") > 1) & (col("size") <= limit))
    )
    chosen = tasks.share(
        documents.sparkSession, HashSet(_select_most_frequent(recurring, limit))
    )

    def fetch(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        found = set()
        for _, texts in slices:
            chunks = split_into_chunks(texts)
            found.update(
                chunks[place] for place in chosen.value.find(_digests(chunks))[0]
            )
        yield [list(found)]

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for chunks in (
            batch["chunk"].to_pylist() for batch in tasks.rebatch(batches, 1024)
        ):
            yield _digests(chunks), vocabulary.value.encode(chunks)

    distinct = tasks.map_text_partitions(documents, fetch, "chunk binary").distinct()
    table = tasks.map_arrow_batches(
        distinct, encode_once, "digest long, ids binary"
    ).toArrow()
    return ChunkCache(table["digest"].to_numpy(), table["ids"].to_pylist())


def encode_by_chunks(
    texts: Sequence[bytes], vocabulary: Vocabulary, shared: ChunkCache
) -> list[bytes]:
    """The packed ids of each text, put together from those of its chunks."""
    data = b"".join(texts)
    text_bounds = lengths_to_offsets(list(map(len, texts)))
    bounds = find_chunk_bounds(data, text_bounds)
    chunks = cut(data, bounds[:-1], bounds[1:])
    encoded = shared.among(chunks, vocabulary)
    unshared = [chunk for chunk in dict.fromkeys(chunks) if chunk not in encoded]
    encoded.update(zip(unshared, vocabulary.encode(unshared), strict=True))
    ids = b"".join([encoded[chunk] for chunk in chunks])

    splits = vocabulary.splits(data, text_bounds)
    joins = np.setdiff1d(bounds, text_bounds)
    reach = 1
    while True:
        token_starts = lengths_to_offsets(
            vocabulary.token_bytes[np.frombuffer(ids, "<u4")]
        )
        starts, ends = _find_boundary_windows(joins, reach, splits, text_bounds)
        firsts, lasts = 4 * np.searchsorted(token_starts, [starts, ends])
        again = vocabulary.encode(cut(data, starts, ends))
        changed = np.array(
            [
                new != old
                for new, old in zip(again, cut(ids, firsts, lasts), strict=True)
            ],
            bool,
        )
        if not changed.any():
            edges = 4 * np.searchsorted(token_starts, text_bounds)
            return cut(ids, edges[:-1], edges[1:])
        between = cut(ids, np.append(0, lasts), np.append(firsts, len(ids)))
        ids = b"".join(chain.from_iterable(zip(between, [*again, b""], strict=True)))
        joins = joins[changed[np.searchsorted(starts, joins, "right") - 1]]
        reach = 2 * reach


def _select_most_frequent(recurring: DataFrame, limit: int) -> np.ndarray:
    """The digests of the most frequent chunks, up to ``limit`` bytes of them.

    The bytes per power of two of frequency tell where the limit is reached, so hardly more than those are sorted.
    """
    level = floor(log2("times"))
    room = limit
    wanted = lit(True)
    for number, size in sorted(
        recurring.groupBy(level).sum("size").collect(), reverse=True
    ):
        if size > room:
            wanted = (level > number) | (
                (level == number) & (col("digest") < (2 * room / size - 1) * 2.0**63)
            )
            break
        room -= size
    ordered = (
        recurring.filter(wanted)
        .orderBy(desc("times"), "digest")
        .limit(limit // MIN_CHUNK_BYTES)
    )
    digests, sizes = tasks.to_numpy_columns(ordered.toArrow(), "digest", "size")
    return digests[np.cumsum(sizes) <= limit].view(np.uint64)


def _find_boundary_windows(
    joins: np.ndarray, reach: int, splits: np.ndarray, text_bounds: np.ndarray
) -> list[np.ndarray]:
    """Disjoint stretches that reach so many splits to both sides of each join, within its text.

    No token spans a split, so the ids outside these stretches cannot be affected by a join inside them.
    """
    texts = np.searchsorted(text_bounds, joins)
    starts = splits[np.maximum(np.searchsorted(splits, joins) - reach, 0)]
    ends = splits[
        np.minimum(np.searchsorted(splits, joins, "right") + reach - 1, len(splits) - 1)
    ]
    starts = np.maximum(starts, text_bounds[texts - 1])
    ends = np.minimum(ends, text_bounds[texts])
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    return [np.delete(starts, overlaps + 1), np.delete(ends, overlaps)]


def _build_encoder(
    documents: DataFrame, vocabulary: Vocabulary, shared_bytes: int
) -> tuple[Callable[[list[bytes]], list[bytes]], Broadcast]:
    tokenizer = tasks.share(documents.sparkSession, vocabulary)
    chunks = tasks.share(
        documents.sparkSession, build_chunk_cache(documents, tokenizer, shared_bytes)
    )
    return (
        lambda texts: encode_by_chunks(texts, tokenizer.value, chunks.value),
        tokenizer,
    )


def _repartition_if_small(documents: DataFrame) -> DataFrame:
    """Deal out a table that is too small to be split, and would leave all cores but one idle."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.select("doc_id", "text").repartition(cores)
        if is_small(documents)
        else documents
    )


def _digests(chunks: Sequence[bytes] | Mapping[bytes, int]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
