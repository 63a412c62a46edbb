"""Predict the probability that an order line loses money, using a model trained on prior years."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    pmod,
    rint,
    when,
    zeroifnull,
)

from tillwright import scratch
from tillwright.model.orders import is_loss, valid_discount
from tillwright.operators.joins import lookup_join
from tillwright.session import create_literal_df

FEATURE_COLUMNS = ("sub_category", "discount_rate")
SUB_CATEGORY_HASH_BUCKETS = 1024


def score_lines(fact: DataFrame, from_year: int) -> DataFrame:
    """Predict ``loss_probability`` for lines from ``from_year`` onwards, using logistic regression on earlier lines.

    The features are the sub-category and the discount rounded to a whole percent. Lines are pre-aggregated by
    feature combination, so training and scoring run on a small set of weighted rows regardless of input size.
    """
    rate_from_percent = when(col("discount").between(1, 100), col("discount") / 100)
    lines = fact.dropna(subset=["year", "profit"]).withColumns(
        {
            "discount_rate": rint(coalesce(valid_discount(), rate_from_percent) * 100)
            / 100,
            "is_loss": is_loss(),
        }
    )
    is_training = col("year") < from_year
    label_counts, metrics = scratch.checkpoint_and_measure(
        lines.groupBy(*FEATURE_COLUMNS).agg(
            count_if(is_training & col("is_loss")).alias("losses"),
            count_if(is_training & ~col("is_loss")).alias("gains"),
        ),
        losses=zeroifnull(F.sum("losses")),
        gains=zeroifnull(F.sum("gains")),
    )
    if metrics["losses"] and metrics["gains"]:
        probabilities = _fit_loss_probabilities(label_counts)
    else:
        smoothed_loss_rate = (metrics["losses"] + 1) / (
            metrics["losses"] + metrics["gains"] + 2
        )
        probabilities = label_counts.select(
            *FEATURE_COLUMNS, lit(smoothed_loss_rate).alias("loss_probability")
        )
    scored = lookup_join(
        lines.filter(~is_training), probabilities, FEATURE_COLUMNS, null_safe=True
    )
    return scored.select(
        "row_id", "order_id", "customer_id", "product_id", "is_loss", "loss_probability"
    )


def _fit_loss_probabilities(label_counts: DataFrame) -> DataFrame:
    """Fit a discount coefficient and an offset per hashed sub-category, then score with column expressions."""
    encoded = label_counts.withColumns(
        {
            "rate": zeroifnull("discount_rate"),
            "rate_unknown": col("discount_rate").isNull().cast("double"),
            "slot": pmod(F.hash("sub_category"), lit(SUB_CATEGORY_HASH_BUCKETS)),
        }
    ).withMetadata(
        "slot", {"ml_attr": {"type": "nominal", "num_vals": SUB_CATEGORY_HASH_BUCKETS}}
    )
    training = encoded.selectExpr(
        "*", "stack(2, 1.0D, losses, 0.0D, gains) AS (label, lines)"
    ).filter("lines > 0")
    stages = [
        OneHotEncoder(inputCol="slot", outputCol="slots", dropLast=False),
        VectorAssembler(
            inputCols=["rate", "rate_unknown", "slots"], outputCol="features"
        ),
        LogisticRegression(weightCol="lines", regParam=1e-4, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(training).stages[-1]
    rate_coef, missing_coef, *offsets = model.coefficients.toArray().tolist()
    with_offsets = lookup_join(
        encoded,
        create_literal_df(
            encoded.sparkSession, enumerate(offsets), "slot int, shift double"
        ),
        "slot",
    )
    logit = (
        model.intercept
        + rate_coef * col("rate")
        + missing_coef * col("rate_unknown")
        + col("shift")
    )
    # Six decimals exceed the model's accuracy, and rounding removes floating-point noise from summation order.
    return with_offsets.select(
        *FEATURE_COLUMNS, F.round(1 / (1 + exp(-logit)), 6).alias("loss_probability")
    )
