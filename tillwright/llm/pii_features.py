"""Feature extraction for the PII model: tokens, token shapes and candidate segment features.

Apart from a few cue words, the features are delexicalized, so the model generalizes across corpora.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest as hashed

from tillwright.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges
from tillwright.llm.semi_markov import FEATURE_BITS, CandidateSegments, SemiMarkovCrf

MAX_TOKENS = 12
# A cue word is a feature of the segments that start within this many tokens after it.
CUE_WINDOW = 4
POSITIONS_PER_STEP = 4096
# EntityStartFilter caches up to 2**CONTEXT_BITS context hashes of eight bytes each.
CONTEXT_BITS = 20

# Words that introduce PII or are part of it, grouped by role.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle sra",
    "name": "name named surname",
    "greeting": "dear sincerely regards",
    "secret": "password passwd pwd passphrase secret token apikey key bearer",
    "phone": "phone tel telephone mobile fax call",
    "birth": "born birth birthday dob",
    "identity": "ssn passport",
    "bank": "iban",
    "dot": "dot",
}
# Words that are only informative next to a digit or a cue word.
HINTS = {
    "at": "at",
    "is": "is",
    "street": "street avenue road lane drive boulevard ave rd",
    "month": "january february march april may june july august september october november december",
    "key prefix": "ghp sk xoxb",
}
# Minimum length of an access key, and the prefix of AWS access key ids.
CODE_LENGTH = 20
KEY_PREFIXES = ("AKIA",)

_ROLES = {
    word: role for role, words in (CUES | HINTS).items() for word in words.split()
}
# Character classes. A token is a single punctuation mark or symbol, or a run of the last three classes.
_UNSEEN, _SPACE, _MARK, _SMALL, _CAPITAL, _OTHER_ALPHANUMERIC = range(6)
_CHAR_CLASSES = np.zeros(0x110000, np.uint8)
# Ids of the two features that depend on segment size, and all log2 size buckets for a text under 4 GB.
_BY_SYMBOL_AND_SIZE, _BY_DIGITS_AND_SIZE = 8, 10
_SIZES = np.arange(32)


@lru_cache(1 << 15)
def _extract_token_features(token: str) -> tuple[int, int, int, int]:
    """Return a token's shape hash, symbol hash (its role, falling back to its shape), cue flag and digit count."""
    digit_count = sum(map(str.isdigit, token))
    case = (
        "lower"
        if token.islower()
        else "upper" if token.isupper() else "title" if token.istitle() else "mixed"
    )
    if not token.isalnum():
        shape = token
    elif len(token) >= CODE_LENGTH and token.startswith(KEY_PREFIXES):
        shape = f"key {len(token)} {token.isascii()}"
    elif digit_count == len(token):
        shape = f"digits {min(digit_count, 12)}"
    elif digit_count:
        shape = f"code {case} {min(len(token).bit_length(), 6)}"
    else:
        shape = f"word {case} {len(token) == 1 and case == 'upper'} {len(token) >= CODE_LENGTH and case == 'mixed'}"
    role = _ROLES.get(token.lower())
    return (
        hashed(shape.encode()),
        hashed((role or shape).encode()),
        role in CUES,
        digit_count,
    )


def _classify_char(character: str) -> int:
    if not character.isalnum():
        return _SPACE if character.isspace() else _MARK
    # The Kelvin sign lowercases to ASCII "k", so it can appear in a cue word.
    if not character.isalpha() or character.isascii() != character.lower().isascii():
        return _OTHER_ALPHANUMERIC
    return (
        _SMALL
        if character.islower()
        else _CAPITAL if character.isupper() else _OTHER_ALPHANUMERIC
    )


def _find_token_bounds(
    text: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return code points, character classes and token starts and ends. The text must start and end with whitespace."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = _CHAR_CLASSES.take(code_points)
    if not classes.all():
        unseen = np.unique(code_points[classes == _UNSEEN])
        _CHAR_CLASSES[unseen] = [
            _classify_char(chr(code_point)) for code_point in unseen.tolist()
        ]
        classes = _CHAR_CLASSES.take(code_points)
    in_token = classes > _SPACE
    is_boundary = np.minimum(classes[1:], classes[:-1]) <= _MARK
    return (
        code_points,
        classes,
        np.flatnonzero(is_boundary & in_token[1:]) + 1,
        np.flatnonzero(is_boundary & in_token[:-1]) + 1,
    )


def _fingerprint_tokens(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 20-bit fingerprint from each token's length and three of its letters, ignoring ASCII case."""
    first, second, last = (
        code_points[indices] & 31 for indices in (starts, starts + 1, ends - 1)
    )
    return ((ends - starts) & 31) << 15 | first << 10 | second << 5 | last


@cache
def _build_role_fingerprints() -> np.ndarray:
    code_points, _, starts, ends = _find_token_bounds(f" {' '.join(_ROLES)} ")
    has_role = np.zeros(1 << 20, bool)
    has_role[_fingerprint_tokens(code_points, starts, ends)] = True
    return has_role


def _tokenize(
    text: str, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, ends and features, with an empty token inserted at each separator offset."""
    code_points, classes, starts, ends = _find_token_bounds(text)
    # Words that have no role and are lowercase after the first letter share the features of "word" or "Word".
    first_classes = classes[starts]
    is_plain = (first_classes == _SMALL) | (
        (first_classes == _CAPITAL) & (ends - starts > 1)
    )
    non_lowercase = np.flatnonzero((classes[1:] > _SMALL) & (classes[:-1] > _MARK))
    is_plain[np.searchsorted(starts, non_lowercase, "right") - 1] = False
    is_plain &= ~_build_role_fingerprints()[
        _fingerprint_tokens(code_points, starts, ends)
    ]
    marks = np.flatnonzero(first_classes == _MARK)
    others = np.flatnonzero(~is_plain & (first_classes != _MARK))
    distinct_marks, mark_ids = np.unique(
        code_points[starts[marks]], return_inverse=True
    )

    vocab = ["", "word", "Word"]
    token_ids = 1 + (first_classes == _CAPITAL)
    token_ids[marks] = len(vocab) + mark_ids
    vocab += map(chr, distinct_marks.tolist())
    token_ids[others] = len(vocab) + np.arange(len(others))
    vocab += [
        text[start:end]
        for start, end in zip(
            starts[others].tolist(), ends[others].tolist(), strict=True
        )
    ]
    insert_at = np.searchsorted(starts, separators)
    features = np.array(list(map(_extract_token_features, vocab)), np.uint64).T.take(
        np.insert(token_ids, insert_at, 0), axis=1
    )
    return (
        np.insert(starts, insert_at, separators),
        np.insert(ends, insert_at, separators),
        features,
    )


class Tokens:
    """The tokens of a batch of passages, with an empty separator token before, between and after the passages.

    ``starts`` and ``ends`` are code point offsets into the passages joined with a one-character delimiter.
    """

    def __init__(self, passages: Sequence[str]):
        self.origins = (
            lengths_to_offsets([len(passage) + 1 for passage in passages]) + 1
        )
        text = "\n".join(["", *passages, ""])
        self.starts, self.ends, (self._shapes, self._symbols, cues, digit_counts) = (
            _tokenize(text, self.origins - 1)
        )
        self._barred = self.starts == self.ends
        separators = np.flatnonzero(self._barred)
        self.firsts = separators[:-1] + 1
        self.lengths = np.diff(separators) - 1
        self._digits = lengths_to_offsets(digit_counts.astype(np.int64))

        # Gap before each token: 0 for none, 1 for whitespace, 2 for a line break or passage boundary.
        self._gaps = np.append(
            2, np.where(self._barred[:-1], 2, self.starts[1:] > self.ends[:-1])
        )
        line_breaks = np.cumsum([len(line) + 1 for line in text.split("\n")[:-1]]) - 1
        self._gaps[np.searchsorted(self.starts, line_breaks)] = 2

        # Hash of the tokens from the last cue word up to each position, or 0 if there is none within CUE_WINDOW.
        near_cue = np.add.outer(np.flatnonzero(cues), np.arange(1, CUE_WINDOW + 1))
        near_cue = np.unique(near_cue[near_cue < len(cues)])
        self._leads = np.zeros(len(cues), np.uint64)
        prefix_hashes = np.zeros(len(near_cue), np.uint64)
        is_pending = np.ones(len(near_cue), bool)
        for distance in range(1, CUE_WINDOW + 1):
            previous = np.maximum(near_cue - distance, 0)
            prefix_hashes = prefix_hashes * GOLDEN_GAMMA + self._symbols[previous]
            is_pending &= ~self._barred[previous]
            found = is_pending & (cues[previous] > 0)
            self._leads[near_cue[found]] = prefix_hashes[found]
            is_pending &= ~found
        self._blanks = lengths_to_offsets(self._gaps**4)

    def covering(self, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap the given code point range."""
        return slice(
            int(np.searchsorted(self.ends, start, "right")),
            int(np.searchsorted(self.starts, end)),
        )

    def bar(self, start: int, end: int) -> None:
        """Mask the tokens that overlap the given code point range, excluding them from all candidate segments."""
        self._barred[self.covering(start, end)] = True

    def free(self) -> np.ndarray:
        """Return the unmasked positions, where a segment can start."""
        return np.flatnonzero(~self._barred)

    def segments(
        self, positions: np.ndarray | None = None, step: int = POSITIONS_PER_STEP
    ) -> Iterator[CandidateSegments]:
        """Yield all segments of up to ``MAX_TOKENS`` tokens with no masked token, in batches of ``step`` starts.

        Segments start at ``positions``, which must be unmasked. The default is every unmasked position.
        """
        positions = self.free() if positions is None else positions
        masked = np.flatnonzero(self._barred)
        for offset in range(0, len(positions), step):
            first_idx = positions[offset : offset + step]
            max_lengths = np.minimum(
                masked[np.searchsorted(masked, first_idx)] - first_idx, MAX_TOKENS
            )
            yield self._featured(
                np.repeat(first_idx, max_lengths), concat_ranges(0, max_lengths)
            )

    def contexts(self) -> np.ndarray:
        """Return a hash per position of every input to its segments' features, except segment size."""
        digit_counts = np.diff(self._digits)
        token_hashes = _combine_hashes(
            mix64(self._shapes),
            self._symbols,
            digit_counts << 3 | self._gaps << 1 | self._barred,
        )
        # A context runs from the token before the position to the one after its longest segment.
        padded = np.pad(token_hashes, (1, MAX_TOKENS))
        context_hashes = self._leads.copy()
        for offset in range(MAX_TOKENS + 2):
            context_hashes *= GOLDEN_GAMMA
            context_hashes += padded[offset : offset + len(token_hashes)]
        return mix64(context_hashes)

    def ceilings(self, segments: CandidateSegments, crf: SemiMarkovCrf) -> np.ndarray:
        """Return an upper bound on each segment's score over all entity kinds and all word and gap lengths."""
        first_idx, extras, features = segments
        size_features = {
            _BY_SYMBOL_AND_SIZE: self._symbols[first_idx],
            _BY_DIGITS_AND_SIZE: self._digit_counts(first_idx, first_idx + extras),
        }
        scores = crf.scores(
            CandidateSegments(
                first_idx,
                extras,
                np.delete(
                    features, [feature_id - 1 for feature_id in size_features], axis=1
                ),
            )
        )
        for feature_id, values in size_features.items():
            distinct, inverse = np.unique(values, return_inverse=True)
            buckets = _hash_feature(
                feature_id,
                np.repeat(distinct, len(_SIZES)),
                np.tile(_SIZES, len(distinct)),
            )
            scores += (
                crf.weights[buckets.reshape(len(distinct), -1)]
                .max(axis=1)
                .take(inverse, axis=0)
            )
        return scores.max(axis=1)

    def _digit_counts(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        return np.minimum(self._digits[last_idx + 1] - self._digits[first_idx], 24)

    def _featured(self, first_idx: np.ndarray, extras: np.ndarray) -> CandidateSegments:
        last_idx = first_idx + extras
        symbols = self._symbols
        gaps = self._gaps

        def hash_segments(values: np.ndarray) -> np.ndarray:
            """Hash each segment's token values together with the gaps between them."""
            sums = np.cumsum(
                _combine_hashes(
                    values[last_idx], extras, np.where(extras, gaps[last_idx], 0)
                )
            )
            return sums - np.append(np.uint64(0), sums)[np.arange(len(sums)) - extras]

        shape_hash = hash_segments(self._shapes)
        symbol_hash = hash_segments(symbols)
        cue_hash = self._leads[first_idx]
        size_bucket = np.log2(self.ends[last_idx] - self.starts[first_idx]).astype(
            np.int64
        )
        digit_counts = self._digit_counts(first_idx, last_idx)
        spacing = np.minimum(
            self._blanks[last_idx + 1] - self._blanks[first_idx + 1], 16
        )
        features = [
            (extras, spacing),
            (shape_hash,),
            (symbol_hash,),
            (symbol_hash, gaps[first_idx] > 0, gaps[last_idx + 1] > 0),
            (symbol_hash, cue_hash),
            (cue_hash,),
            (cue_hash, self._shapes[first_idx]),
            (symbols[first_idx], size_bucket),
            (symbols[first_idx], symbols[last_idx]),
            (digit_counts, size_bucket),
            (digit_counts > 0, spacing),
            (symbols[first_idx - 1], gaps[first_idx]),
            (symbols[last_idx + 1], gaps[last_idx + 1]),
            (self._shapes[last_idx], self._shapes[last_idx + 1], gaps[last_idx + 1]),
        ]
        return CandidateSegments(
            first_idx,
            extras,
            np.array(
                [_hash_feature(n, *parts) for n, parts in enumerate(features, 1)]
            ).T,
        )


class EntityStartFilter:
    """Prunes positions where no entity can start, given the weights of a fitted CRF.

    Prose has few distinct contexts, so pruned contexts are cached. An evicted context is evaluated again.
    """

    def __init__(self, crf: SemiMarkovCrf):
        self._crf = crf
        self._harmless = np.zeros(1 << CONTEXT_BITS, np.uint64)

    def open_positions(self, tokens: Tokens) -> np.ndarray:
        """Return the unmasked positions that cannot be pruned. Decoding only these is equivalent to decoding all."""
        contexts = tokens.contexts()
        positions = tokens.free()
        slots = (contexts >> np.uint64(64 - CONTEXT_BITS)).view(np.int64)
        positions = positions[(self._harmless[slots] != contexts)[positions]]
        _, unique_idx, inverse = np.unique(
            contexts[positions], return_index=True, return_inverse=True
        )
        representatives = positions[unique_idx]
        is_candidate = np.zeros(len(contexts), bool)
        for segments in tokens.segments(representatives):
            # The margin allows for rounding error: the upper bound and the score sum their weights in different orders.
            is_candidate[
                segments.starts[
                    tokens.ceilings(segments, self._crf) > self._crf.least_score - 0.01
                ]
            ] = True
        pruned = representatives[~is_candidate[representatives]]
        self._harmless[slots[pruned]] = contexts[pruned]
        return positions[is_candidate[representatives][inverse]]


def _hash_feature(feature_id: int, *parts: np.ndarray) -> np.ndarray:
    return (
        _combine_hashes(np.full(len(parts[0]), feature_id), *parts)
        >> (64 - FEATURE_BITS)
    ).astype(np.int32)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = parts[0].astype(np.uint64)
    for part in parts[1:]:
        combined *= GOLDEN_GAMMA
        combined += part.astype(np.uint64, copy=False)
    return mix64(combined)
