"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed segment features.

A labelling segments a sequence into entities of bounded length and single non-entity tokens. Its score is
the sum of the entities' feature weights, plus a transition weight for each pair of adjacent entities.

Sequences are concatenated in flat arrays, each followed by a separator token that no entity may include.
Segment ``[p, l]`` is the ``l + 1`` tokens starting at position ``p``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
LEARNING_RATE = 0.5
_IMPOSSIBLE_SCORE = -1e9


class CandidateSegments(NamedTuple):
    """A batch of candidate entities. ``features[i]`` holds the features of segment ``[starts[i], extras[i]]``."""

    starts: np.ndarray
    extras: np.ndarray
    features: np.ndarray


class TrainingBatch(NamedTuple):
    """A batch of annotated sequences. ``entities`` has one row (start, extra tokens, kind) per true entity."""

    segments: CandidateSegments
    firsts: np.ndarray
    lengths: np.ndarray
    entities: np.ndarray


class SemiMarkovCrf:
    """A semi-Markov CRF with a weight per feature and entity kind, and a transition weight per pair of kinds."""

    def __init__(self, n_kinds: int, max_tokens: int):
        self.max_tokens = max_tokens
        self.weights = np.zeros((1 << FEATURE_BITS, n_kinds), np.float32)
        self.transitions = np.zeros((n_kinds, n_kinds))
        # Most segments are not entities. A negative bias encodes this prior, so early batches need not learn it.
        self.bias = -6.0

    @property
    def least_score(self) -> float:
        """The pruning threshold: an entity must score above it to contribute positively with two transitions."""
        return -2 * max(self.transitions.max(), 0)

    def learn(self, batches: Sequence[TrainingBatch], epochs: int) -> None:
        """Maximize the conditional likelihood of the annotations with AdaGrad."""
        grad_squares = np.ones_like(self.weights)
        transition_grad_squares = np.ones_like(self.transitions)
        for batch in [*batches] * epochs:
            _, segment_grad, transition_grad = self.likelihood(batch)
            active_rows = np.flatnonzero(np.abs(segment_grad).max(axis=1) > 1e-4)
            features, inverse = np.unique(
                batch.segments.features[active_rows].reshape(-1), return_inverse=True
            )
            repeated_grad = np.repeat(
                segment_grad[active_rows], batch.segments.features.shape[1], axis=0
            )
            weight_grad = np.column_stack(
                [np.bincount(inverse, column) for column in repeated_grad.T]
            )
            grad_squares[features] += weight_grad**2
            self.weights[features] += (
                LEARNING_RATE * weight_grad / np.sqrt(grad_squares[features])
            )
            transition_grad_squares += transition_grad**2
            self.transitions += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_grad_squares)
            )

    def likelihood(self, batch: TrainingBatch) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the log-likelihood and its gradients for segment scores and transitions, using forward-backward."""
        (starts, extras, _), seq_starts, lengths, entities = batch
        size = (seq_starts + lengths).max() + 1 + self.max_tokens
        n_kinds = len(self.transitions)
        max_tokens = self.max_tokens
        scores = np.full((size, max_tokens, n_kinds), _IMPOSSIBLE_SCORE)
        scores[starts, extras] = self.scores(batch.segments)
        # The last state represents a token outside any entity.
        transitions = np.vstack([self.transitions, np.zeros(n_kinds)])
        offsets = np.arange(max_tokens)

        alpha = np.full((size, n_kinds + 1), _IMPOSSIBLE_SCORE)
        alpha_start = np.full((size, n_kinds), _IMPOSSIBLE_SCORE)
        alpha[seq_starts, n_kinds] = 0
        for step in range(lengths.max()):
            pos = seq_starts[lengths > step] + step
            alpha_start[pos] = _logsumexp(alpha[pos][:, :, None] + transitions, 1)
            segment_starts = pos[:, None] - offsets
            alpha[pos + 1, :n_kinds] = _logsumexp(
                alpha_start[segment_starts] + scores[segment_starts, offsets], 1
            )
            alpha[pos + 1, n_kinds] = _logsumexp(alpha[pos], 1)

        beta = np.zeros((size, n_kinds + 1))
        beta_start = np.full((size, n_kinds), _IMPOSSIBLE_SCORE)
        for step in reversed(range(lengths.max())):
            pos = seq_starts[lengths > step] + step
            beta_start[pos] = _logsumexp(
                scores[pos] + beta[pos[:, None] + offsets + 1, :n_kinds], 1
            )
            beta_entity = _logsumexp(transitions + beta_start[pos][:, None], 2)
            beta[pos] = np.logaddexp(beta[pos + 1, n_kinds:], beta_entity)

        log_z = _logsumexp(alpha[seq_starts + lengths], 1)
        log_z_by_pos = log_z[
            np.searchsorted(seq_starts, np.arange(size), "right") - 1, None
        ]
        segment_log_probs = (
            (alpha_start - log_z_by_pos)[starts]
            + scores[starts, extras]
            + beta[starts + extras + 1, :n_kinds]
        )
        transition_log_probs = (
            alpha[:, :n_kinds, None]
            + self.transitions
            + (beta_start - log_z_by_pos)[:, None]
        )

        true_segments = np.zeros_like(scores)
        true_transitions = np.zeros_like(self.transitions)
        true_segments[tuple(entities.T)] = 1
        is_adjacent = entities[:-1, 0] + entities[:-1, 1] + 1 == entities[1:, 0]
        np.add.at(
            true_transitions,
            (entities[:-1, 2][is_adjacent], entities[1:, 2][is_adjacent]),
            1,
        )
        log_likelihood = (
            scores[tuple(entities.T)].sum()
            + (true_transitions * self.transitions).sum()
            - log_z.sum()
        )
        return (
            log_likelihood,
            true_segments[starts, extras] - np.exp(segment_log_probs),
            true_transitions - np.exp(transition_log_probs).sum(axis=0),
        )

    def scores(self, segments: CandidateSegments) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(
            (self.weights.take(column, axis=0) for column in segments.features.T),
            np.float32(self.bias),
        )

    def decode(
        self, candidates: Iterable[CandidateSegments]
    ) -> list[tuple[int, int, int]]:
        """Return the entities of the highest-scoring labelling as (start token, exclusive end token, kind).

        An entity that scores at most ``least_score`` cannot improve a labelling, so the Viterbi search
        visits only the few candidates above that threshold.
        """
        candidates_by_start = defaultdict(list)
        for segments in candidates:
            scores = self.scores(segments)
            for row, kind in zip(*np.nonzero(scores > self.least_score), strict=True):
                start = int(segments.starts[row])
                candidates_by_start[start].append(
                    (
                        start + int(segments.extras[row]) + 1,
                        int(kind),
                        float(scores[row, kind]),
                    )
                )

        # A path is a (score, linked list of entities) pair. ``paths_by_end`` holds the best path per end and kind.
        best = (0.0, None)
        paths_by_end = defaultdict(dict)
        for position in sorted(
            {
                *candidates_by_start,
                *(
                    end
                    for entities in candidates_by_start.values()
                    for end, _, _ in entities
                ),
            }
        ):
            incoming = paths_by_end.pop(position, {})
            for end, kind, score in candidates_by_start.get(position, ()):
                paths = [
                    (total + self.transitions[prev_kind, kind], backpointer)
                    for prev_kind, (total, backpointer) in incoming.items()
                ]
                total, backpointer = max([best, *paths], key=lambda path: path[0])
                if (
                    kind not in paths_by_end[end]
                    or total + score > paths_by_end[end][kind][0]
                ):
                    paths_by_end[end][kind] = (
                        total + score,
                        ((position, end, kind), backpointer),
                    )
            best = max([best, *incoming.values()], key=lambda path: path[0])

        entities, backpointer = [], best[1]
        while backpointer:
            entity, backpointer = backpointer
            entities.append(entity)
        return entities[::-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_values, -60)).sum(axis=axis)
    ) + max_values.squeeze(axis)
