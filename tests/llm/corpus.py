"""Small test corpora. All texts, including any PII or abusive content, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import read_extract_rows
from tillwright.session import create_literal_df

# Input column names that could collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "label",
    "digest",
    "n_words",
    "kept",
    "score",
    "spans",
    "token_ids",
    "bucket",
    "count",
    "row",
    "_",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "...",
    "x",
    "Two words",
    "ÉCOLE école \u00a0no-break\u2003space İ ß 漢字かな 😀😀 \x00 nul\x1f\x7f",
    "it's  they'll\n\n\n  'tis <|endoftext|> x<|endoftext|>y <|end 12345 ,,, ",
    "w" * 70_000,
    "again " * 3_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with a few stop words."""
    rng = Random(seed)
    syllables = "ba do fi gu ka le mo nu pa ri so tu ve wi zo é".split()

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.25
            else generate_pseudoword()
        )

    def generate_pseudoword() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = [
        [generate_word() for _ in range(min(9, n_words - start))]
        for start in range(0, n_words, 9)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by non-consecutive, unordered ids, including negative ones."""
    return {
        (index * 7919 + 5) % 100_003 - 50_000: text for index, text in enumerate(texts)
    }


def documents(spark: SparkSession, rows: dict | Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with a few partitions and all ``CONFLICTING_COLUMNS``."""
    df = create_literal_df(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def with_duplicate_and_null_ids(rows: dict) -> list[tuple]:
    """Return the rows plus duplicates of the last three, a null value for the last id, and a row with a null id."""
    records = list(rows.items())
    return [*records, *records[-3:], (records[-1][0], None), (None, records[-1][1])]


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_extract_rows(data_dir, "documents")
    }


def load_sample_labels(data_dir: str, label_column: str) -> dict[int, int]:
    return {
        row["doc_id"]: row[label_column]
        for row in read_extract_rows(data_dir, "labels")
    }


def load_benchmark_items(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["item_id"], row["text"])
        for row in read_extract_rows(data_dir, "benchmark")
    ]
