"""Detect and redact personally identifiable information (PII).

Pattern matching detects emails, IP addresses, card numbers and international phone numbers. A semi-Markov
CRF detects entities that depend on token shape and context: names, street addresses, birth dates, national
ID and bank account numbers, local phone numbers, spelled-out emails and secrets. It scores whole candidate
segments and predicts boundaries and entity kinds jointly.

Every text is decoded in full. A position is skipped only when the fitted weights prove that no entity
starts there. The corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, xxhash64

from tillwright.llm import pii_examples, pii_patterns, tasks
from tillwright.llm.pii_examples import SPANS_TYPE
from tillwright.llm.pii_features import MAX_TOKENS, EntityStartFilter, Tokens
from tillwright.llm.pii_patterns import Span
from tillwright.llm.semi_markov import TrainingBatch, SemiMarkovCrf
from tillwright.operators.columns import quoted

SENTENCES_PER_BATCH = 64

# Every pattern match contains at least one of these bytes.
_PATTERN_BYTES = b"0123456789@"


class PiiModel:
    """A trained CRF and its entity labels."""

    def __init__(self, crf: SemiMarkovCrf, kinds: Sequence[str]):
        self.crf, self.kinds = crf, list(kinds)

    @classmethod
    def fit(
        cls, examples: DataFrame, *, max_examples: int = 3000, epochs: int = 2
    ) -> PiiModel:
        """Train on at most ``max_examples`` annotated sentences, which are collected to the driver.

        ``examples`` has ``text`` and ``spans`` columns, with spans in the format returned by :func:`find_pii`.
        Null texts are ignored, as are spans that are empty, overlap an earlier span or exceed ``MAX_TOKENS``.
        A model trained without any entities predicts none.
        """
        valid_examples = examples.select("text", "spans").filter(
            col("text").rlike(r"[\p{L}\p{N}]")
        )
        sentences = (
            valid_examples.orderBy(xxhash64("text"), "text", "spans")
            .limit(max_examples)
            .toArrow()
            .to_pylist()
        )
        kinds = sorted(
            {span["kind"] for sentence in sentences for span in sentence["spans"] or ()}
        )
        starts = range(0, len(sentences), SENTENCES_PER_BATCH)
        crf = SemiMarkovCrf(max(len(kinds), 1), MAX_TOKENS)
        crf.learn(
            [
                build_training_batch(
                    sentences[start : start + SENTENCES_PER_BATCH], kinds
                )
                for start in starts
            ],
            epochs,
        )
        return cls(crf, kinds)

    @classmethod
    def for_corpus(cls, documents: DataFrame, *, max_examples: int = 3000) -> PiiModel:
        """Train on synthetic entities inserted into text sampled from at most ``max_examples`` documents."""
        return cls.fit(
            pii_examples.generate_synthetic_examples(documents, max_examples),
            max_examples=max_examples,
        )

    def spans(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return the PII spans in each UTF-8 text, ordered by start offset and then by kind."""
        decoded = [text.decode() for text in texts]
        tokens = Tokens(decoded)
        spans_by_text = [[] for _ in texts]
        for text_idx, text in enumerate(texts):
            if any(byte in text for byte in _PATTERN_BYTES):
                spans_by_text[text_idx] = pii_patterns.find_pattern_spans(
                    decoded[text_idx]
                )
                for _, start, end in spans_by_text[text_idx]:
                    tokens.bar(
                        tokens.origins[text_idx] + start, tokens.origins[text_idx] + end
                    )

        for token_start, token_end, kind_idx in self.crf.decode(
            tokens.segments(self._screen.open_positions(tokens))
        ):
            text_idx = np.searchsorted(tokens.firsts, token_start, "right") - 1
            start = tokens.starts[token_start] - tokens.origins[text_idx]
            end = tokens.ends[token_end - 1] - tokens.origins[text_idx]
            spans_by_text[text_idx].append(
                Span(self.kinds[kind_idx], int(start), int(end))
            )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    @cached_property
    def _screen(self) -> EntityStartFilter:
        return EntityStartFilter(self.crf)


def find_pii(documents: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, each span with ``kind``, ``start`` and ``end`` in code points.

    Spans are sorted by start offset, with ties ordered as email, ip, card, phone. Those four kinds may overlap
    each other; CRF spans never overlap any span. If ``model`` is omitted, one is trained on ``documents``.

    Null or empty texts have no spans. Duplicate rows and null ids are passed through.
    """
    broadcast_model = tasks.share(
        documents.sparkSession, model or PiiModel.for_corpus(documents)
    )
    return tasks.map_texts(
        documents,
        lambda texts: [broadcast_model.value.spans(texts)],
        f"spans {SPANS_TYPE}",
    )


def redact_pii(
    documents: DataFrame,
    model: PiiModel | None = None,
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans detected by :func:`find_pii` using :func:`mask_spans`, preserving all rows and columns.

    For redacted rows, ``length_column`` is set to the new text length. All other rows, including those with
    null text, are unchanged.
    """
    broadcast_model = tasks.share(
        documents.sparkSession, model or PiiModel.for_corpus(documents)
    )

    def redact(texts: list[bytes]) -> tasks.Columns:
        spans_by_text = broadcast_model.value.spans(texts)
        results = [
            mask_spans(text.decode(), spans) if spans else text
            for text, spans in zip(texts, spans_by_text, strict=True)
        ]
        return results, list(map(bool, spans_by_text))

    # Pack the other columns into a struct to avoid name collisions. Its text field holds an is-null flag.
    fields = [
        isnull("text").alias("text") if name == "text" else quoted(name)
        for name in documents.columns
    ]
    packed = documents.select(struct(*fields).alias("row"), "text")
    row = col("row").withField("text", when(~col("row.text"), col("text")))
    if length_column in documents.columns:
        length = F.length("text").cast(documents.schema[length_column].dataType)
        row = row.withField(
            length_column,
            when(col("changed"), length).otherwise(col("row")[length_column]),
        )
    redacted = tasks.map_texts(packed, redact, "text string, changed boolean", ["row"])
    return redacted.select(row.alias("row")).select("row.*")


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans merge into the first.

    When two numbers are adjacent, one may only be detected after the other is masked, so the patterns are
    reapplied until no matches remain.
    """
    while spans:
        parts, prev_end = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= prev_end:
                parts += [text[prev_end:start], f"[{kind.upper()}]"]
            prev_end = max(prev_end, end)
        text = "".join([*parts, text[prev_end:]])
        spans = pii_patterns.find_pattern_spans(text)
    return text


def build_training_batch(
    sentences: Sequence[dict], kinds: Sequence[str]
) -> TrainingBatch:
    """Convert annotated sentences into a CRF training batch."""
    tokens = Tokens([sentence["text"] for sentence in sentences])
    entities, prev_end = [], 0
    for sentence, offset in zip(sentences, tokens.origins, strict=False):
        for span in sorted(sentence["spans"] or (), key=lambda span: span["start"]):
            token_span = tokens.covering(
                offset + max(span["start"], 0),
                offset + min(span["end"], len(sentence["text"])),
            )
            if (
                prev_end
                <= token_span.start
                < token_span.stop
                <= token_span.start + MAX_TOKENS
            ):
                entities.append(
                    (
                        token_span.start,
                        token_span.stop - token_span.start - 1,
                        kinds.index(span["kind"]),
                    )
                )
                prev_end = token_span.stop
    segments = next(tokens.segments(step=len(tokens.starts)))
    return TrainingBatch(
        segments,
        tokens.firsts,
        tokens.lengths,
        np.array(entities, np.int64).reshape(-1, 3),
    )
