"""Queries that run the corpus operators on a directory of Parquet tables and return compact, comparable results.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwright import scratch
from tillwright.llm import (
    bpe,
    decontamination,
    embeddings,
    licenses,
    near_duplicates,
    pii,
    quality,
    toxicity,
    urls,
)
from tillwright.llm.pii_patterns import KINDS as PATTERN_KINDS
from tillwright.llm.token_store import TokenStore
from tillwright.llm.vocabulary import Vocabulary

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Documents are hashed into this many folds, and one fold is held out when training the toxicity model.
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled as good, and whether it is sampled."""
    return quality.importance_resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, the maximum coverage, and all spans as license:start:end."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = toxicity.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.create_rules_df(spark, URL_RULES)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum, read back by id from a temporary token store."""
    documents = read_table(spark, data_dir, "documents")
    store_dir = scratch.create_temp_dir(spark, "tokens")
    TokenStore.write(documents, store_dir, Vocabulary.load(), end_id=0)
    stored_df = TokenStore.open(spark, store_dir).read(documents)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and all its PII spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_spans(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return with_token_digests(encoded_df).drop("token_ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates, and whether it is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace the decoded text of a BPE round trip with a token count and SHA-256 digests of the ids and text."""
    return encoded_df.selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
