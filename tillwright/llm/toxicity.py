"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Some identity terms appear mostly in abusive training examples, so a naive classifier learns to flag the
terms themselves. To reduce this bias, each labelled sentence with an identity term is paired with copies
that substitute other terms, and training penalises their logit differences. Neutral mentions then score alike.

The model is a logistic regression over words and word prefixes, with features for whether each is present,
repeated or frequent in a text. Weights are sparse and non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    broadcast,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from tillwright.llm import tasks
from tillwright.llm.arrays import HashSet, lengths_to_offsets, concat_ranges
from tillwright.llm.keyed import sample_labelled_documents
from tillwright.llm.words import ALPHANUMERIC, TokenizedTexts

# Terms within a tuple are substituted for each other to generate counterfactuals.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "buddhist",
        "hindu",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "buddhists",
        "hindus",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "citizens"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "citizen"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young", "female", "male"),
)
PREFIX_BYTES = (4, 5, 6, 7, 8, 10, 12)
# A repeated term is frequent if it occurs at least once per this many words.
FREQUENT_WORDS = 100
# Minimum G-test statistic for a feature's association with toxic text (p = 0.001).
MIN_EVIDENCE = 10.8
MAX_SWEEPS = 200

# A feature is a term hash with the frequency level (present, repeated, frequent) in the two lowest bits.
_TERM_BITS = ~np.uint64(3)
# A column-major sparse matrix: one (row indices, values) pair per feature.
_SparseColumns = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted ``features``. A text's logit is ``bias`` plus the weights of its features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on that row's full text.

        Null or empty text is scored as having no known features. Duplicate rows are preserved.
        """
        model_bc = tasks.share(
            documents.sparkSession,
            (_FeatureMatcher(self.features), self.weights, self.bias),
        )

        def score_texts(texts: list[bytes]) -> tasks.Columns:
            matcher, weights, bias = model_bc.value
            text_idx, feature_idx = matcher.find(texts)
            return [
                _sigmoid(bias + np.bincount(text_idx, weights[feature_idx], len(texts)))
            ]

        return tasks.map_texts(documents, score_texts, "score double")


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    max_features: int = 2_000,
    sparsity: float = 0.3,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on at most ``max_labelled`` rows of ``labels``, which has ``doc_id`` and a 0/1 ``toxic`` column.

    Spark selects the top ``max_features`` features by G-test and counts their distinct combinations; only
    those counts are collected. The objective is the summed log loss, plus an L1 penalty weighted by
    ``sparsity``, plus ``pairing`` times the mean squared logit difference for each identity term mention.

    Null labels and labels with no matching document are ignored. Without toxic examples, all scores are below 0.5.
    """
    sampled_labels = broadcast(sample_labelled_documents(labels, "toxic", max_labelled))
    with tasks.workspace(documents.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            documents.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .drop("doc_id")
        )
        features = np.sort(_select_features(examples, max_features))
        matcher_bc = tasks.share(documents.sparkSession, _FeatureMatcher(features))

        def featurize(
            df: DataFrame, output_col: str, *passthrough_cols: str
        ) -> DataFrame:
            def extract_features(texts: list[bytes]) -> tasks.Columns:
                text_idx, feature_idx = matcher_bc.value.find(texts)
                return [
                    tasks.to_list_array(
                        feature_idx,
                        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
                    )
                ]

            return tasks.map_texts(
                df, extract_features, f"{output_col} array<int>", passthrough_cols
            )

        patterns = (
            featurize(examples, "present", "label")
            .groupBy("present", "label")
            .count()
            .toArrow()
        )
        originals = workspace.store(
            featurize(
                generate_counterfactuals(examples, identity_terms),
                "before",
                "swapped",
                "share",
            )
        )
        pairs = featurize(
            originals.withColumnRenamed("swapped", "text"), "after", "before", "share"
        )
        changes = pairs.groupBy(
            array_except("before", "after"), array_except("after", "before")
        ).sum("share")
        changes = changes.toDF("lost", "gained", "share").toArrow()

    weights, bias = _fit_coordinate_descent(
        patterns, changes, len(features), sparsity, pairing
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased sentence (``text``) that contains an identity term with its ``swapped`` variants.

    Terms must be plain lowercase words. The ``share`` weights for each mention sum to 1.
    """
    alternatives = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    replacements = create_map(
        *(lit(item) for entry in alternatives.items() for item in entry)
    )
    replacements = try_element_at(
        replacements.cast("map<string, array<string>>"), "term"
    )
    sentences = examples.select(
        explode(split(lower("text"), r"[.!?\n]+")).alias("text")
    )
    matched_terms = array_distinct(
        regexp_extract_all("text", lit(rf"\b({'|'.join(alternatives)})\b"))
    )
    swaps = sentences.withColumn("term", explode(matched_terms)).withColumn(
        "other", explode(replacements)
    )
    swapped = regexp_replace(
        "text", concat(lit(r"\b"), "term", lit(r"\b")), col("other")
    )
    return swaps.select(
        "text", swapped.alias("swapped"), (1 / F.size(replacements)).alias("share")
    )


class _FeatureMatcher:
    """Matches texts against the selected features."""

    def __init__(self, features: np.ndarray):
        self._features = HashSet(features)
        self._terms = HashSet(features & _TERM_BITS)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) matches as two parallel arrays."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        packed_pairs = []
        for positions, terms in _terms(words):
            matches, member_idx = self._terms.find(terms)
            packed_pairs.append(words.text_of(positions[matches]) << 32 | member_idx)
        text_idx, features = _features(
            words, np.concatenate(packed_pairs), self._terms.members
        )
        matches, member_idx = self._features.find(features)
        return text_idx[matches], member_idx


def _terms(words: TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word positions, term hashes) for whole words and for each prefix length."""
    term_groups = [
        (np.arange(len(words.starts)), words.hashes),
        *map(words.prefixes, PREFIX_BYTES),
    ]
    return [(positions, hashes & _TERM_BITS) for positions, hashes in term_groups]


def _features(
    words: TokenizedTexts, packed_pairs: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text indices, features) from term occurrences packed as ``text_idx << 32 | term_idx``."""
    packed_pairs, term_counts = np.unique(packed_pairs, return_counts=True)
    text_idx = packed_pairs >> 32
    levels = np.where(
        term_counts > 1, 2 + (term_counts * FREQUENT_WORDS >= words.counts[text_idx]), 1
    )
    return np.repeat(text_idx, levels), np.repeat(
        terms[packed_pairs & 0xFFFFFFFF], levels
    ) | concat_ranges(0, levels).view(np.uint64)


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    def count_features(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        for batch, texts in slices:
            words = TokenizedTexts(texts, ALPHANUMERIC)
            positions, hashes = map(np.concatenate, zip(*_terms(words), strict=True))
            terms, inverse = np.unique(hashes, return_inverse=True)
            text_idx, occurrences = _features(
                words, words.text_of(positions) << 32 | inverse, terms
            )
            features, inverse, totals = np.unique(
                occurrences, return_inverse=True, return_counts=True
            )
            yield features, totals, np.bincount(
                inverse, batch["label"].to_numpy()[text_idx]
            )

    def log_likelihood(successes: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (successes, total - successes)
        )

    n_examples, n_positive = (
        lit(float(value or 0))
        for value in examples.agg(count("*"), F.sum("label")).first()
    )
    counts = tasks.map_text_partitions(
        examples, count_features, "feature long, texts long, toxic double", ["label"]
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_texts, n_toxic = col("texts"), col("toxic")
    g_stat = 2 * (
        log_likelihood(n_toxic, n_texts)
        + log_likelihood(n_positive - n_toxic, n_examples - n_texts)
        - log_likelihood(n_positive, n_examples)
    )
    significant_df = counts.filter(
        (n_toxic * n_examples > n_texts * n_positive) & (g_stat >= MIN_EVIDENCE)
    )
    return (
        significant_df.orderBy(g_stat.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_sparse_columns(
    size: int, *column_values: tuple[pa.ChunkedArray, float]
) -> _SparseColumns:
    """Build a sparse matrix from (column of per-row feature indices, value to assign) pairs."""
    combined = [(column.combine_chunks(), value) for column, value in column_values]
    rows = np.concatenate(
        [column.value_parent_indices().to_numpy() for column, _ in combined]
    )
    features = np.concatenate([column.flatten().to_numpy() for column, _ in combined])
    values = np.concatenate(
        [np.full(len(column.flatten()), value) for column, value in combined]
    )
    order = np.argsort(features, kind="stable")
    offsets = lengths_to_offsets(np.bincount(features, minlength=size))
    return [
        (rows[indices], values[indices])
        for indices in np.split(order, offsets[1:])[:size]
    ]


def _fit_coordinate_descent(
    patterns: pa.Table, changes: pa.Table, size: int, sparsity: float, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimise the loss using coordinate descent with Newton steps."""
    labels, counts = tasks.to_numpy_columns(patterns, "label", "count")
    penalties = 2 * pairing * changes["share"].to_numpy()
    feature_matrix = _build_sparse_columns(size, (patterns["present"], 1.0))
    swap_matrix = _build_sparse_columns(
        size, (changes["lost"], 1.0), (changes["gained"], -1.0)
    )
    weights, bias = np.zeros(size), 0.0
    logits, logit_diffs = np.zeros(len(patterns)), np.zeros(len(changes))
    order = np.argsort(
        [-(counts[rows] @ (2 * labels[rows] - 1)) for rows, _ in feature_matrix],
        kind="stable",
    )

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        scores = _sigmoid(logits[rows])
        return (
            counts[rows] @ (scores - labels[rows]),
            counts[rows] @ (scores * (1 - scores)) + 1e-9,
        )

    for sweep in range(MAX_SWEEPS):
        # A weak prior centred on a logit of -2 keeps the bias finite when labels are single-class or missing.
        gradient, hessian = compute_derivatives(slice(None))
        step = float(np.clip(-(gradient + 0.1 * (bias + 2)) / (hessian + 0.1), -1, 1))
        bias, logits, max_step = bias + step, logits + step, abs(step)
        is_full_sweep = sweep % 10 == 0
        for feature in order if is_full_sweep else order[weights[order] > 0]:
            (rows, _), (swap_rows, signs) = (
                feature_matrix[feature],
                swap_matrix[feature],
            )
            gradient, hessian = compute_derivatives(rows)
            gradient += sparsity + penalties[swap_rows] @ (
                logit_diffs[swap_rows] * signs
            )
            step = max(
                min(-gradient / (hessian + penalties[swap_rows].sum()), 1),
                -1,
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
            logit_diffs[swap_rows] += step * signs
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < 1e-3:
            break
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
