"""Detect license texts and notices in documents.

Each template is reduced to a few fingerprints by winnowing its word trigrams (Schleimer, Wilkerson and
Aiken, 2003), which are stored in an inverted index. Any six consecutive template words contain a fingerprint
and every document trigram is looked up, so no passage of that length is missed. Each hit seeds a banded
alignment of the template and document in both directions, which tolerates word substitutions, insertions
and deletions. The corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillwright.llm import tasks
from tillwright.llm.arrays import HashSet
from tillwright.llm.license_templates import Template, standard_templates
from tillwright.llm.words import ALPHANUMERIC, TokenizedTexts

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4
# Maximum distance from the diagonal in words, and maximum drop below the best score before an alignment stops.
ALIGNMENT_BAND = 12
ALIGNMENT_DROPOFF = 12
MATCH, MISMATCH, GAP = 2, -1, -1
# Limits the size of the broadcast index. All published licenses combined have far fewer words than this.
MAX_TEMPLATE_WORDS = 2_000_000

_MATCHES = (
    "matches array<struct<license: string, coverage: double, start: long, end: long>>"
)


class _Match(NamedTuple):
    first: int
    last: int
    score: int
    coverage: float
    license: str
    is_accepted: bool


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` for each row, ordered by position in the text.

    Each match has ``license``, ``coverage``, ``start`` and ``end``. Matching ignores ASCII case, punctuation
    and line breaks. ``coverage`` is the fraction of template words aligned to an identical word. A span runs
    from the first matched word to the last, in code points with an exclusive end. Overlaps are resolved by
    highest alignment score, then highest coverage, then license sort order. A full license is therefore
    reported as one match, while a standalone grant clause, header or notice is scored against its own template.

    Null or empty texts have no matches. Duplicate rows and null ids are passed through.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    broadcast_index = tasks.share(documents.sparkSession, index)
    return tasks.map_texts(
        documents, lambda texts: [broadcast_index.value.scan(texts)], _MATCHES
    )


def winnow(hashes: np.ndarray, window_size: int = WINNOW_WINDOW_SIZE) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


@lru_cache(256)
def extend(
    template: tuple[int, ...], text: tuple[int, ...]
) -> tuple[int, int, tuple[int, ...]]:
    """Find the best banded alignment between a prefix of ``template`` and a prefix of ``text``.

    Returns the score, the number of words consumed from ``text``, and the matched words.
    """
    # Each cell stores its score and a linked list of the words matched along its path.
    row = {j: (j * GAP, None) for j in range(min(ALIGNMENT_BAND, len(text)) + 1)}
    best_score, num_consumed, best_path = 0, 0, None
    for i, word in enumerate(template, 1):
        prev_row, row = row, {}
        for j in range(
            max(i - ALIGNMENT_BAND, min(prev_row)),
            min(i + ALIGNMENT_BAND, len(text)) + 1,
        ):
            candidates = [
                (cell[0] + GAP, cell[1])
                for cell in (prev_row.get(j), row.get(j - 1))
                if cell
            ]
            if diagonal := prev_row.get(j - 1):
                score, path = diagonal
                is_equal = word == text[j - 1]
                candidates.append(
                    (score + MATCH, (word, path))
                    if is_equal
                    else (score + MISMATCH, path)
                )
            cell = max(candidates, key=lambda candidate: candidate[0], default=None)
            if cell and cell[0] >= best_score - ALIGNMENT_DROPOFF:
                row[j] = cell
                if cell[0] > best_score:
                    (best_score, best_path), num_consumed = cell, j
        if not row:
            break
    matched_words = []
    while best_path:
        word, best_path = best_path
        matched_words.append(word)
    return best_score, num_consumed, tuple(matched_words)


class TemplateIndex:
    """Inverted index from fingerprints to (template, position) postings, with templates stored as word hashes."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._templates = []
        postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words, essential = (
                TokenizedTexts([text.encode()], ALPHANUMERIC)
                for text in (template.text, template.essential)
            )
            if len(ngrams := words.grams(NGRAM_SIZE)) == 0:
                raise ValueError(
                    f"A template of {template.license} has fewer than {NGRAM_SIZE} words."
                )
            self._templates.append(
                (
                    template.license,
                    tuple(words.hashes.tolist()),
                    set(essential.hashes.tolist()),
                )
            )
            for position in winnow(ngrams).tolist():
                postings[int(ngrams[position])].append((template_idx, position))
        if sum(len(words) for _, words, _ in self._templates) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time."
            )
        self._fingerprints = HashSet(np.array(list(postings), np.uint64))
        self._postings = [
            postings[fingerprint] for fingerprint in self._fingerprints.members.tolist()
        ]
        bags = [
            np.unique(np.array(words, np.uint64), return_counts=True)
            for _, words, _ in self._templates
        ]
        self._vocabulary = HashSet(
            np.concatenate([np.empty(0, np.uint64), *(words for words, _ in bags)])
        )
        self._bags = [
            (self._vocabulary.find(words)[1], counts) for words, counts in bags
        ]

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, float, int, int]]]:
        """Return the matches in each text as (license, coverage, start, end) tuples."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        positions, fingerprints = self._fingerprints.find(words.grams(NGRAM_SIZE))
        is_within_text = words.within_texts(positions, NGRAM_SIZE)
        hits = np.column_stack([words.text_of(positions), positions, fingerprints])[
            is_within_text
        ]
        vocab_hits = self._vocabulary.find(words.hashes)

        # Skip hits on the diagonal of a rejected alignment: they would only repeat it, and long texts have thousands.
        matches_by_text = defaultdict(list)
        covered_until = {}
        rejected_until = {}
        for text_idx, position, fingerprint in hits.tolist():
            for template_idx, offset in self._postings[fingerprint]:
                diagonal = template_idx, position - offset
                if position > max(
                    covered_until.get(template_idx, -1),
                    rejected_until.get(diagonal, -1),
                ):
                    match = self._align(
                        words, vocab_hits, text_idx, position, template_idx, offset
                    )
                    if match and match.is_accepted:
                        matches_by_text[text_idx].append(match)
                        covered_until[template_idx] = match.last
                    else:
                        rejected_until[diagonal] = (
                            match.last if match else words.bounds[text_idx + 1] - 1
                        )

        results = [[] for _ in texts]
        for text_idx, matches in matches_by_text.items():
            for match in _remove_overlaps(matches):
                span = words.code_points(
                    text_idx,
                    np.array([words.starts[match.first], words.ends[match.last]]),
                )
                results[text_idx].append(
                    (match.license, match.coverage, *span.tolist())
                )
        return results

    def _align(
        self,
        words: TokenizedTexts,
        vocab_hits: tuple[np.ndarray, np.ndarray],
        text: int,
        position: int,
        template: int,
        offset: int,
    ) -> _Match | None:
        """Extend a seed hit into an alignment, or return None if a bag-of-words check rules out a match.

        ``vocab_hits`` holds the positions and vocabulary ids of the words that occur in any template.
        """
        license_id, pattern, essential = self._templates[template]
        start = max(position - offset - ALIGNMENT_BAND, words.bounds[text])
        end = min(
            position - offset + len(pattern) + ALIGNMENT_BAND, words.bounds[text + 1]
        )
        (positions, vocab_ids), (bag_ids, bag_counts) = vocab_hits, self._bags[template]
        window_counts = np.bincount(
            vocab_ids[slice(*positions.searchsorted([start, end]))],
            minlength=bag_ids[-1] + 1,
        )
        if (
            np.minimum(window_counts[bag_ids], bag_counts).sum() / len(pattern)
            < self._min_coverage
        ):
            return None
        window = tuple(words.hashes[start:end].tolist())
        seed = position - start
        if not essential.issubset(window):
            return None
        left_score, left_len, left_words = extend(
            pattern[:offset][::-1], window[:seed][::-1]
        )
        right_score, right_len, right_words = extend(pattern[offset:], window[seed:])
        coverage = len(left_words + right_words) / len(pattern)
        is_accepted = coverage >= self._min_coverage and essential.issubset(
            left_words + right_words
        )
        return _Match(
            position - left_len,
            position + right_len - 1,
            left_score + right_score,
            coverage,
            license_id,
            is_accepted,
        )


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.license, match.first),
    ):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected)
