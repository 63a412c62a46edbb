"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted: one on the *target* (documents labelled as good) and one on the
*raw* corpus. A document's importance weight is the ratio of its likelihoods under the two. The sample is
the top k documents by log weight plus Gumbel noise, which is equivalent to weighted sampling without
replacement.

The features are token unigrams (words and punctuation), token bigrams and shape bigrams. A shape encodes
case, length and whether a token repeats one of the previous two, which signals low quality in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from tillwright import scratch
from tillwright.llm import tasks
from tillwright.llm.arrays import GOLDEN_GAMMA, sum_segments
from tillwright.llm.keyed import (
    sample_labelled_documents,
    deduplicate_id_values,
    exclude_ids,
)
from tillwright.llm.words import WORDS_AND_MARKS, TokenizedTexts, build_byte_class_table
from tillwright.operators.ranking import running_total

BUCKET_BITS = 16
# Pseudocount added to each bucket, which shrinks the ratios of rare n-grams towards 1.
SMOOTHING = 20
# The method assumes examples of equal length, so each log weight is normalized to this many tokens.
EXAMPLE_LENGTH = 128

_BYTE_CLASSES = np.frombuffer(
    build_byte_class_table(rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]"), np.uint8
)
# Log ratios are summed as fixed-point integers in this unit, so a weight does not depend on the rest of its batch.
_UNIT = 2.0**-24


def importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    *,
    keep: int | None = None,
    max_labelled: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_weight``, ``sample_key``, ``place`` and ``kept`` for each document.

    ``labels`` has ``doc_id`` and a 0/1 ``quality``; at most ``max_labelled`` labels are used. The raw model is
    fitted on every document. ``keep`` is the sample size. It defaults to the number of documents above the
    weight threshold that best separates the labelled good documents from the bad.

    A null or wordless text gets a null weight and is never kept. Unless the labels contain both classes, all
    other documents are kept by default. Duplicate texts get equal weights but independent noise. Rows with a
    null id are dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    documents = deduplicate_id_values(documents)
    labelled_df = broadcast(sample_labelled_documents(labels, "quality", max_labelled))
    ratios = tasks.share(
        documents.sparkSession,
        _log_ratios(documents.join(labelled_df, "doc_id", "left")),
    )
    scored_df = tasks.map_texts(
        documents, partial(_compute_log_weights, ratios), "n_tokens long, total long"
    )
    log_weight = try_divide(col("total") * (_UNIT * EXAMPLE_LENGTH), "n_tokens")
    weights_df = scratch.checkpoint(
        scored_df.select("doc_id", "n_tokens", log_weight.alias("log_weight"))
    )
    if keep is None:
        keep = weights_df.filter(
            col("log_weight")
            > _find_best_threshold(weights_df.join(labelled_df, "doc_id"))
        ).count()
    return scratch.checkpoint(gumbel_top_k(weights_df, keep, seed))


def filter_by_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`importance_resample` rejects, preserving all columns."""
    return exclude_ids(
        documents, importance_resample(documents, labels, **options).filter("NOT kept")
    )


def gumbel_top_k(weights_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key``, its descending rank ``place``, and ``kept`` for the top ``k`` rows with a ``log_weight``.

    The noise is derived from a hash of ``doc_id`` and the seed, so a retried task draws the same sample.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    keyed_df = weights_df.withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )
    ranked_df = running_total(keyed_df, [desc("sample_key"), "doc_id"], lit(1)).drop(
        "running", "overall"
    )
    return ranked_df.withColumn(
        "kept", (col("place") <= k) & col("sample_key").isNotNull()
    )


def _ngram_buckets(words: TokenizedTexts) -> list[np.ndarray]:
    """Return one array per n-gram type, holding the hash bucket of the n-gram that ends at each token."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.bounds[:-1][words.counts > 0]] = 0
        return shifted

    tokens = words.hashes
    text_bytes = np.frombuffer(words.original, np.uint8)
    previous = lag(tokens)
    shapes = (
        _BYTE_CLASSES[text_bytes[words.starts]]
        | _BYTE_CLASSES[text_bytes[words.ends - 1]] << 2
    )
    shapes |= np.minimum((words.lengths + 1) >> 1, 3).astype(np.uint8) << 4
    shapes |= (tokens == previous).view(np.uint8) << 6 | (tokens == lag(previous)).view(
        np.uint8
    ) << 7
    ngrams = (
        tokens,
        (tokens + (previous >> 1)) * GOLDEN_GAMMA,
        (lag(shapes).astype(np.uint64) << 8 | shapes) * GOLDEN_GAMMA,
    )
    return [(ngram >> (64 - BUCKET_BITS)).view(np.int64) for ngram in ngrams]


def _count_ngram_buckets(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for documents, texts in slices:
        words = TokenizedTexts(texts, WORDS_AND_MARKS)
        label_offsets = np.repeat(
            documents["label"].to_numpy().astype(np.int64) << BUCKET_BITS, words.counts
        )
        for buckets in _ngram_buckets(words):
            np.add.at(counts.reshape(-1), label_offsets + buckets, 1)
    raw_counts = counts.sum(axis=0)
    used_buckets = np.flatnonzero(raw_counts)
    yield used_buckets, raw_counts[used_buckets], counts[1, used_buckets]


def _log_ratios(documents: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model, in units of ``_UNIT``."""
    partial_counts_df = tasks.map_text_partitions(
        documents.fillna(0, "label"),
        _count_ngram_buckets,
        "bucket int, raw long, good long",
        ["label"],
    )
    counts_df = partial_counts_df.groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")
    )
    buckets, raw_counts, target_counts = tasks.to_numpy_columns(
        counts_df.toArrow(), "bucket", "raw", "good"
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = np.zeros(1 << BUCKET_BITS, np.int64)
    ratios[buckets] = np.round(
        np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING)) / _UNIT
    )
    return ratios


def _compute_log_weights(ratios: Broadcast, texts: list[bytes]) -> tasks.Columns:
    words = TokenizedTexts(texts, WORDS_AND_MARKS)
    return words.counts, sum_segments(
        sum(ratios.value[buckets] for buckets in _ngram_buckets(words)), words.bounds
    )


def _find_best_threshold(labelled_df: DataFrame) -> float:
    """Return the midpoint between two adjacent labelled log weights that minimizes misclassifications."""
    weights, labels = tasks.to_numpy_columns(
        labelled_df.select("log_weight", "label").dropna().toArrow(),
        "log_weight",
        "label",
    )
    distinct_weights, inverse = np.unique(weights, return_inverse=True)
    gains = np.cumsum(np.bincount(inverse, 1 - 2 * labels))[:-1]
    if not labels.any() or not (gains > 0).any():
        return -np.inf
    return float(distinct_weights[gains.argmax() : gains.argmax() + 2].mean())
