"""Suggest a product's sub-category from the words in its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from tillwright import scratch
from tillwright.operators.joins import lookup_join
from tillwright.operators.keys import first_per_key


def suggest_sub_categories(dim_product: DataFrame, held_out: Column) -> DataFrame:
    """Suggest a sub-category for each named product that is unlabelled or ``held_out`` for evaluation.

    Each word in a name votes for the labels of the training products that contain it, weighted by the
    square of each label's share. A brand or product type, which nearly always has one label, therefore
    outweighs many colour and style words. Names with no known word fall back to the most common label.
    """
    named_products = dim_product.dropna(subset=["product_id", "product_name"])
    products = scratch.checkpoint(
        named_products.select("product_id", "product_name", "sub_category")
    )
    is_training = coalesce((col("sub_category") != "") & ~held_out, lit(False))
    training = products.filter(is_training)
    to_predict = products.filter(~is_training)

    word_votes = lookup_join(
        to_predict.select("product_id", _explode_words()),
        _compute_word_votes(training),
        "word",
        "inner",
    )
    label_scores = word_votes.groupBy("product_id", "label").agg(
        F.sum("vote").alias("votes")
    )
    top_labels = first_per_key(label_scores, "product_id", [-col("votes"), "label"])
    most_common = (
        training.groupBy("sub_category")
        .count()
        .orderBy(desc("count"), "sub_category")
        .first()
    )
    suggestion = coalesce("label", lit(most_common and most_common.sub_category)).alias(
        "suggested_sub_category"
    )
    return to_predict.join(top_labels, "product_id", "left").select(
        *products.columns, suggestion
    )


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Compute the vote weight of each (word, label) pair. Weights are integers so that their sums are deterministic."""
    words = training.select(_explode_words(), col("sub_category").alias("label"))
    counts = scratch.checkpoint(words.groupBy("word", "label").count())
    totals = counts.groupBy("word").agg(F.sum("count").alias("products"))
    share = col("count") / (col("products") + 1)
    return lookup_join(counts, totals, "word").select(
        "word", "label", ceil(share * share * 1e9).alias("vote")
    )


def _explode_words() -> Column:
    words = regexp_extract_all(upper(lower("product_name")), lit(r"\p{L}{2,}"), 0)
    return explode(array_distinct(words)).alias("word")
