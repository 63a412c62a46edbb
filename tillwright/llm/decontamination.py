"""Detect benchmark passages in documents with a prefix-filtered set join.

Each window of benchmark words is a set of short shingles, ordered by ascending corpus frequency. A document
must contain all of them, so the prefix used as the join key is a single token: the rarest shingle.
A match on that token determines the window's position. The candidate is dropped if the document is too short
or the window would extend beyond its bounds, and is otherwise verified word for word.

The corpus is scanned twice and never shuffled: once to count the benchmark's shingles, once to find the
prefix tokens. Only Bloom filters of bounded size are broadcast, so the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from tillwright import scratch
from tillwright.llm import tasks
from tillwright.llm.arrays import lengths_to_offsets, cut, concat_ranges
from tillwright.llm.bloom import BloomFilter
from tillwright.llm.keyed import deduplicate_id_values, exclude_ids
from tillwright.llm.words import ALPHANUMERIC, TokenizedTexts
from tillwright.operators.joins import lookup_join

SHINGLE_WORDS = 4
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or all words of a
    shorter item. A document word is a hit if it lies inside an occurrence of a window; ``passages`` are the
    spans of consecutive hits, as zero-based word offsets with exclusive ends. A document is contaminated if at
    least ``percent`` percent of its words, and at least one, are hits.

    Null texts and texts without words match nothing. Duplicate items count once, and an item with a null id
    produces hits but is not listed. Documents with a null id are dropped, and the rest are deduplicated by id.
    With an empty benchmark no document is contaminated.
    """
    spark = documents.sparkSession
    documents = deduplicate_id_values(documents)
    with tasks.workspace(spark, "decontamination") as workspace:
        windows = workspace.store(_build_windows(benchmark, window_words))
        # A window shorter than a shingle is treated as a single shingle, so there are at most four sizes.
        sizes = [
            size
            for (size,) in windows.select(least("size", lit(SHINGLE_WORDS)))
            .distinct()
            .collect()
        ]
        index = workspace.store(
            _build_prefix_index(
                windows,
                workspace.store(_count_corpus_shingles(documents, windows, sizes)),
            )
        )

        prefixes = tasks.share(spark, BloomFilter(index.select("shingle")))
        schema = "doc_id long, n_words long, position long, shingle long, lead long, context string"
        probes = workspace.store(
            tasks.map_text_partitions(
                documents,
                partial(_probe, prefixes, sizes, window_words),
                schema,
                ["doc_id"],
            )
        )
        hits = _aggregate_hits_by_document(
            _find_occurrences(probes.filter("position IS NOT NULL"), index)
        )

        n_hit = coalesce("n_hit", lit(0))
        document_stats = probes.filter("position IS NULL").join(hits, "doc_id", "left")
        return scratch.checkpoint(
            document_stats.select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("item_ids", "passages")
                ),
                ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`detect_contamination`, preserving all columns."""
    return exclude_ids(
        documents,
        detect_contamination(documents, benchmark, **options).filter("contaminated"),
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window with its ``item_id``, ``size``, ``words`` and hashed ``shingles``."""

    def extract_windows(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        for items, texts in slices:
            words = TokenizedTexts(texts, ALPHANUMERIC)
            sizes = np.minimum(words.counts, window_words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                window_starts = concat_ranges(
                    words.bounds[:-1][sizes == size],
                    words.counts[sizes == size] - size + 1,
                )
                shingle_counts = np.full(
                    len(window_starts), max(size - SHINGLE_WORDS, 0) + 1
                )
                hashes = words.grams(min(size, SHINGLE_WORDS))[
                    concat_ranges(window_starts, shingle_counts)
                ]
                yield (
                    items["item_id"].take(words.text_of(window_starts)),
                    np.full(len(window_starts), size),
                    cut(
                        words.lowered,
                        words.starts[window_starts],
                        words.ends[window_starts + size - 1],
                    ),
                    tasks.to_list_array(hashes, lengths_to_offsets(shingle_counts)),
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, size int, words string, shingles array<long>"
    windows = tasks.map_text_partitions(benchmark, extract_windows, schema, ["item_id"])
    return windows.withColumn("words", split("words", _WORD_SEPARATOR_PATTERN))


def _count_corpus_shingles(
    documents: DataFrame, windows: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across all documents."""
    bloom_bc = tasks.share(
        documents.sparkSession,
        BloomFilter(windows.select(explode("shingles")).distinct()),
    )

    def count_shingles(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        for _, texts in slices:
            words = TokenizedTexts(texts, ALPHANUMERIC)
            for size in sizes:
                yield np.unique(
                    _filter_shingles(words, size, bloom_bc.value)[1], return_counts=True
                )

    counts = tasks.map_text_partitions(
        documents, count_shingles, "shingle long, times long"
    )
    return counts.groupBy("shingle").agg(F.sum("times").alias("times"))


def _build_prefix_index(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Group ``windows`` by prefix token and item, recording the token's ``offset`` in each window.

    A window whose rarest shingle appears in no document cannot match and is dropped.
    """
    shingles = windows.select(
        "item_id", "size", "words", posexplode("shingles").alias("offset", "shingle")
    )
    sort_key = struct(coalesce("times", lit(0)).alias("times"), "shingle", "offset")
    rarest = (
        lookup_join(shingles, counts, "shingle")
        .groupBy("item_id", "size", "words")
        .agg(F.min(sort_key).alias("rarest"))
    )
    prefixes = rarest.select("item_id", "size", "words", "rarest.*").filter("times > 0")
    return prefixes.groupBy("shingle", "item_id").agg(
        F.min("size").alias("shortest"),
        collect_list(struct("offset", "size", "words")).alias("windows"),
    )


def _probe(
    prefixes: Broadcast,
    sizes: Sequence[int],
    window_words: int,
    slices: tasks.TextSlices,
) -> Iterator[tasks.Columns]:
    """Yield one row with a null position per document, and one row per candidate prefix token with its context."""
    for documents, texts in slices:
        words, (ids,) = TokenizedTexts(texts, ALPHANUMERIC), tasks.to_numpy_columns(
            documents, "doc_id"
        )
        yield ids, words.counts, *[[None] * len(ids)] * 4
        for size in sizes:
            positions, shingles = _filter_shingles(words, size, prefixes.value)
            doc_indices = words.text_of(positions)
            radius = window_words - size if size == SHINGLE_WORDS else 0
            first_word = np.maximum(positions - radius, words.bounds[doc_indices])
            last_word = (
                np.minimum(positions + size + radius, words.bounds[doc_indices + 1]) - 1
            )
            context = cut(
                words.lowered, words.starts[first_word], words.ends[last_word]
            )
            word_offsets = positions - words.bounds[doc_indices]
            yield ids[doc_indices], words.counts[
                doc_indices
            ], word_offsets, shingles, positions - first_word, context


def _filter_shingles(
    words: TokenizedTexts, size: int, bloom: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    shingles = words.grams(size)
    positions = bloom.passing(shingles)
    positions = positions[words.within_texts(positions, size)]
    return positions, shingles[positions]


def _find_occurrences(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return the document word spans, ``start`` to ``end``, covered by each item's verified windows.

    Windows that share a prefix token all overlap at that token, so together they cover a single span.
    """
    joined = lookup_join(
        probes.withColumn("context", split("context", _WORD_SEPARATOR_PATTERN)),
        index,
        "shingle",
        "inner",
    )
    in_bounds = "w.offset <= position AND position - w.offset + w.size <= n_words"
    is_match = "slice(context, int(lead - w.offset + 1), w.size) = w.words"
    verified = joined.filter("shortest <= n_words").selectExpr(
        "doc_id",
        "item_id",
        "position",
        f"explode(array(filter(windows, w -> if({in_bounds}, {is_match}, false)))) AS found",
    )
    return verified.filter("size(found) > 0").selectExpr(
        "doc_id",
        "item_id",
        "position - array_max(found.offset) AS start",
        "position + array_max(transform(found, w -> w.size - w.offset)) AS end",
    )


def _aggregate_hits_by_document(occurrences: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = occurrences.withColumn("reached", F.max("end").over(preceding_rows))
    is_new_span = col("reached").isNull() | (col("start") > col("reached"))
    merged = with_max_end.groupBy("doc_id").agg(
        F.sum(greatest(col("end") - greatest("start", "reached"), lit(0))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_list(when(is_new_span, col("start")))).alias("start"),
        array_append(
            sort_array(collect_list(when(is_new_span, col("reached")))), F.max("end")
        ).alias("end"),
    )
    return merged.select(
        "doc_id", "n_hit", "item_ids", arrays_zip("start", "end").alias("passages")
    )
