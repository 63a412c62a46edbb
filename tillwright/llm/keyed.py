"""Deduplicate, filter and sample wide rows by id with minimal shuffling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, isnull, min_by, struct, xxhash64

from tillwright import scratch
from tillwright.llm import tasks
from tillwright.llm.bloom import BloomFilter
from tillwright.operators.columns import quoted


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the full row with the smallest ``value`` for each non-null id, ordering nulls last.

    Full rows are shuffled only if a check of the id column finds duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    row_struct = struct(*map(quoted, df.columns))
    first_row = min_by(
        row_struct, struct(isnull(value), value, xxhash64(row_struct.cast("string")))
    )
    return df.groupBy(key).agg(first_row.alias("first")).select("first.*")


def deduplicate_id_values(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Select only the id, cast to long, and the value, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        df.select(col(key).cast("long").alias(key), value), key, value
    )


def join_by_id(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join documents with a materialized DataFrame that has one row per id for a subset of their ids."""
    return documents.filter(_build_bloom_predicate(lookup_df)).join(lookup_df, "doc_id")


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in the materialized DataFrame ``excluded_ids``, preserving all columns.

    Only rows that match a Bloom filter of those ids go through the anti join. Rows with a null id are kept.
    """
    is_candidate = _build_bloom_predicate(excluded_ids) & col("doc_id").isNotNull()
    candidates = documents.filter(is_candidate).alias("document")
    false_positives = candidates.join(
        excluded_ids.alias("dropped"),
        expr("document.doc_id = dropped.doc_id"),
        "left_anti",
    )
    return documents.filter(~is_candidate).union(false_positives)


def sample_labelled_documents(
    labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` for at most ``limit`` labelled documents, sampled by id hash.

    Null labels are ignored. If a document has several labels, the highest is used.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return take_lowest_hashes(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        xxhash64("doc_id"),
        limit,
    )


def take_lowest_hashes(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Checkpoint and return the ``limit`` rows with the lowest 64-bit hashes, which must be distinct.

    The row count gives an estimated hash cutoff, so the final task receives only about twice ``limit`` rows.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return scratch.checkpoint(
        df.filter(hash_col < (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(limit)
    )


def _build_bloom_predicate(ids: DataFrame) -> Column:
    id_hash = xxhash64(col("doc_id").cast("long"))
    bloom_bc = tasks.share(ids.sparkSession, BloomFilter(ids.select(id_hash)))

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_bc.value.passing(hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return might_contain(id_hash)
