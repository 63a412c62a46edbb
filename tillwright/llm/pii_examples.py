"""Generate synthetic PII training examples for unlabeled corpora.

Random synthetic entities and hard negatives are inserted between words sampled from the corpus, so the
model learns both the entity formats and the corpus's ordinary text. To avoid using real PII, words
containing a digit or an at sign are excluded, as is any text following a cue word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillwright.llm import tasks
from tillwright.llm.keyed import take_lowest_hashes
from tillwright.llm.pii_features import CUES, HINTS
from tillwright.llm.pii_patterns import Span

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Template placeholders: <d3> is three digits, <x8-40> is 8 to 40 hex digits, <role> is a word with that role,
# <Role> is its capitalized form, and <word> is a random word. In context templates, "|" marks the entity position.
_ALPHABETS = {
    "d": string.digits,
    "x": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "a": string.ascii_letters,
    "c": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_DATE_TEMPLATES = (
    "<d2>/<d2>/<d4>",
    "<d4>-<d2>-<d2>",
    "<d2>.<d2>.<d4>",
    "<d1-2> <Month> <d4>",
    "<Month> <d1-2>, <d4>",
)
_NAME_TEMPLATES = (
    "<Word> <Word>",
    "<Word> <Word>",
    "<Word> <u1>. <Word>",
    "<Word> <Word>-<Word>",
)
_ASSIGNMENT_TEMPLATES = (
    "<secret>=|",
    "<secret>: |",
    "<secret> = |",
    '<secret> = "|"',
    '<secret>="|"',
    "<secret>='|'",
)
_ENTITY_TEMPLATES = (
    ("person", ("<Title>. |", "<Title> |"), ("<Word>", *_NAME_TEMPLATES)),
    (
        "person",
        ("my name is |", "<Name>: |", "Dear |,", "<Greeting>, |"),
        _NAME_TEMPLATES,
    ),
    (
        "street_address",
        ("|", "at |"),
        ("<d1-4> <Word> <Street>", "<d1-4> <Word> <Word> <Street>"),
    ),
    (
        "birth_date",
        ("born |", "born on |", "<Birth>: |", "date of birth |"),
        _DATE_TEMPLATES,
    ),
    ("national_id", ("|", "SSN |", "SSN: |"), ("<d3>-<d2>-<d4>",)),
    (
        "national_id",
        ("<identity> |", "<Identity>: |", "<identity> number |"),
        ("<d9>", "<u1><d7-8>"),
    ),
    (
        "iban",
        ("|", "IBAN |", "IBAN: |"),
        ("<u2><d2> <d4> <d4> <d4> <d4> <d2>", "<u2><d2> <u4> <d4> <d4> <d4> <d2>"),
    ),
    ("iban", ("|", "IBAN |", "IBAN: |"), ("<u2><d18-25>",)),
    (
        "local_phone",
        ("|", "<phone> |", "<Phone>: |"),
        ("(<d3>) <d3>-<d4>", "<d3>-<d3>-<d4>", "<d3>.<d3>.<d4>"),
    ),
    (
        "local_phone",
        ("<phone> |", "<Phone>: |"),
        ("<d3> <d4> <d4>", "<d3-5> <d6-8>", "<d3>-<d4>", "<d10>"),
    ),
    (
        "spelled_email",
        ("|",),
        ("<word> at <word> dot <l2-3>", "<word> [at] <word> [dot] <l2-3>"),
    ),
    (
        "spelled_email",
        ("|",),
        ("<word>(at)<word>(dot)<l2-3>", "<word> dot <word> at <word> dot <l2-3>"),
    ),
    (
        "secret",
        _ASSIGNMENT_TEMPLATES,
        ("<x8-24>", "<x16-64>", "<x32-40>", "<m8-40>", "<word><d2-4>", "<Word><d2-4>"),
    ),
    (
        "secret",
        (
            *_ASSIGNMENT_TEMPLATES,
            "api_key=|",
            '"<secret>": "|"',
            "password is |",
            "Bearer |",
        ),
        ("<x8-48>", "<m12-48>"),
    ),
    ("secret", _ASSIGNMENT_TEMPLATES, ("<c8-31>", "<c32-64>")),
    (
        "secret",
        ("|",),
        (
            "AKIA<c16>",
            "AKIA<u16>",
            "ghp_<m36>",
            "ghp_<a36>",
            "sk-<m32-48>",
            "sk-<a32-48>",
        ),
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    *(
        "<d1-6>",
        "<d1-2>.<d1-2>",
        "version <d1>.",
        "<Word> <d1>.<d1>.",
        "<u2> <u2>-<u2> <d1>.<d1>.",
        "v<d1>.<d1>.<d2>",
    ),
    *(
        "$<d1-3>.<d2>",
        "<d1-2>%",
        "<d2>:<d2>",
        "<d1-3>,<d3>",
        "<d4>-<d4>",
        "(<d4>)",
        "<d7-19>",
        "<d4> <d4> <d4> <d4>",
    ),
    *(
        "<d3>.<d3>.<d1-3>.<d1-3>",
        "<d1-3> <d1-3> <d1-4>",
        "<d1-4> <Word> <Word>",
        "<word><d1-2>",
        "<u1-3><d1-4>",
    ),
    *(
        "commit <x7-40>",
        "<x32-64>",
        "<Word> <Word>",
        "<u3-30>",
        "<word> at <word>",
        "<word> dot <word>",
    ),
    *(
        "<secret> <word>",
        "<secret> is <word>",
        "<Secret> <Word>",
        "<secret>. <Word>",
        "<secret> <d1-4>",
    ),
    *("the <street>", "born in <d4>"),
    *(
        "<name> <word>",
        "name is <word>",
        "<name>. <Word>",
        "<greeting> <word>",
        "<phone> <word>",
        "<title> <word>",
    ),
)
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _ENTITY_TEMPLATES))

_WORDS_BY_ROLE = {role: words.split() for role, words in (CUES | HINTS).items()}
_CUE_TAIL_PATTERN = re.compile(
    rf"\b(?:{'|'.join(' '.join(CUES.values()).split())})\b.*", re.IGNORECASE
)


def generate_synthetic_examples(
    documents: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` rows of ``text`` and labeled ``spans`` from at most ``count`` hash-sampled documents."""
    sample_hash = xxhash64("doc_id", lit(seed))
    sampled_keys = take_lowest_hashes(
        documents.select(sample_hash.alias("choice")).distinct(), col("choice"), count
    )
    examples_per_doc = -(-count // max(sampled_keys.count(), 1))
    sampled_docs = documents.select(sample_hash.alias("choice"), "text").join(
        broadcast(sampled_keys), "choice"
    )

    def generate_examples(slices: tasks.TextSlices) -> Iterator[tasks.Columns]:
        for rows, texts in slices:
            examples = []
            for doc_hash, text in zip(rows["choice"].to_pylist(), texts, strict=True):
                rng, words = Random(doc_hash), text.decode().split(" ")
                examples += [example(rng, words) for _ in range(examples_per_doc)]
            yield list(zip(*examples, strict=True))

    distinct_docs = sampled_docs.groupBy("choice").agg(F.min("text").alias("text"))
    return tasks.map_text_partitions(
        distinct_docs, generate_examples, f"text string, spans {SPANS_TYPE}", ["choice"]
    )


def example(rng: Random, words: Sequence[str]) -> tuple[str, list[Span]]:
    """Generate an example with one entity and one hard negative in random order, using ``words`` as filler."""
    kind, context_templates, value_templates = rng.choice(_ENTITY_TEMPLATES)
    prefix, suffix = _fill_template(rng, rng.choice(context_templates)).split("|")
    entity = _fill_template(rng, rng.choice(value_templates))
    head = _sample_filler_text(rng, words)
    tail = _sample_filler_text(rng, words)
    hard_negative = f"{_fill_template(rng, '<word> ' + rng.choice(_HARD_NEGATIVE_TEMPLATES))} {_sample_filler_text(rng, words)}and "
    head, tail = (
        (hard_negative + head, tail)
        if rng.random() < 0.5
        else (head, tail + hard_negative)
    )
    suffix += rng.choice((" ", " ", " ", ". ", ", ", ".\n", "\n"))
    if kind == "person" and suffix == " ":
        tail = tail[:1].lower() + tail[1:]
    start = len(head + prefix)
    return head + prefix + entity + suffix + tail, [
        Span(kind, start, start + len(entity))
    ]


def _sample_filler_text(rng: Random, words: Sequence[str]) -> str:
    start = rng.randrange(len(words))
    sampled_words = _CUE_TAIL_PATTERN.sub(
        "", " ".join(words[start : start + rng.randint(0, 4)])
    ).split(" ")
    return "".join(
        f"{word} "
        for word in sampled_words
        if 0 < len(word) <= 40 and not re.search("[0-9@]", word)
    )


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name, min_len, max_len = placeholder.groups()
        if min_len:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        role_words = _WORDS_BY_ROLE.get(name.lower())
        word = (
            rng.choice(role_words)
            if role_words
            else "".join(rng.choices(_ALPHABETS["l"], k=rng.randint(4, 9)))
        )
        return word.capitalize() if name.istitle() else word

    return re.sub(r"<([A-Za-z]+)(\d*)-?(\d*)>", expand_placeholder, template)
