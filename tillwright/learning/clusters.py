"""Cluster customers by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from tillwright import scratch
from tillwright.model.orders import is_loss, valid_discount


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Compute order count, total spend, mean discount and share of loss-making lines for each known customer."""
    return (
        fact.filter(col("customer_name").isNotNull())
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            zeroifnull(F.sum(when(col("price") > 0, col("price")))).alias("spend"),
            zeroifnull(avg(valid_discount())).alias("mean_discount"),
            (count_if(is_loss()) / count("*")).alias("loss_share"),
        )
    )


def cluster_customers(
    fact: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` column to the output of :func:`build_customer_features`.

    Order count and spend are log-transformed so that a few very large accounts do not form their own
    clusters. All four features are then standardised.
    """
    features = [
        log1p("order_count"),
        log1p("spend"),
        col("mean_discount"),
        col("loss_share"),
    ]
    customers, metrics = scratch.checkpoint_and_measure(
        build_customer_features(fact),
        buyers=count("*"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    if not metrics["buyers"]:
        return customers.withColumn("cluster", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(
            features, metrics["means"], metrics["spreads"], strict=True
        )
    ]
    assembled = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
