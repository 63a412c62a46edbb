"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
``documents`` schema. The first stage deduplicates by id and drops rows with a null id, null text or no
words. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright import scratch
from tillwright.llm import bpe, decontamination, near_duplicates, pii, quality
from tillwright.llm.keyed import deduplicate_by_id
from tillwright.llm.queries import read_table, with_token_digests
from tillwright.llm.tasks import Workspace
from tillwright.llm.vocabulary import Vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labeled high quality as the target."""
    return quality.filter_by_quality(
        deduplicate_by_id(docs), read_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(deduplicate_by_id(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``."""
    return pii.redact_pii(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, with digests of the ids and the decoded text."""
    return with_token_digests(bpe.round_trip(docs, Vocabulary.load()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(scratch.create_temp_dir(spark, "corpus"))
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
