"""Deterministic random sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    nth_value,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwright import scratch
from tillwright.operators.joins import lookup_join

# Hash buckets (cells) per sampled row in each stratum. Roughly one in this many input rows is shuffled.
CELLS_PER_DRAW = 100


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows per stratum, or all rows if there are fewer. Adds ``stratum_rows``.

    Each row gets a pseudo-random arrival time from its hash, and the earliest are selected. Exact duplicates
    share a hash, so they are counted first and assigned the earliest of that many independent arrival
    times. Only the rows from :func:`select_sample_candidates` are shuffled for this step.
    """
    candidates_df = select_sample_candidates(rows, strata, size, seed)
    counts_df = candidates_df.groupBy(*candidates_df.columns).agg(
        count("*").alias("_copies")
    )
    copies_df = counts_df.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(size))))
    )
    arrival_time = aggregate(
        sequence(lit(1), "_copy"),
        lit(0.0),
        lambda acc, copy: acc + _interarrival_time(copy) / (col("_copies") - copy + 1),
    )
    arrival_window = Window.partitionBy("_stratum").orderBy("_arrival", *rows.columns)
    ranked_df = copies_df.withColumn("_arrival", arrival_time).withColumn(
        "_turn", row_number().over(arrival_window)
    )
    return ranked_df.filter(col("_turn") <= size).select(*rows.columns, "stratum_rows")


def select_sample_candidates(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return every row that could be sampled from its stratum, using counts aggregated before the shuffle.

    Rows are bucketed by hash. The earliest single-copy arrivals of ``size`` buckets give a cutoff time by which the
    sample is full. Duplicates make a row arrive earlier, but their number is bounded by the bucket's row count.
    """
    hashed_df = rows.withColumns(
        {"_stratum": struct(*strata), "_hash": xxhash64(lit(seed), *rows.columns)}
    )
    bucketed_df = hashed_df.withColumn(
        "_cell", pmod("_hash", lit(CELLS_PER_DRAW * size))
    )
    base_arrival = _interarrival_time(lit(1))
    bucket_stats_df = bucketed_df.groupBy("_stratum", "_cell").agg(
        count("*").alias("_rows"), F.min(base_arrival).alias("_earliest")
    )

    stratum_window = Window.partitionBy("_stratum").orderBy("_earliest")
    stratum_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff = coalesce(
        nth_value("_earliest", size).over(stratum_window), lit(float("inf"))
    )
    cutoffs_df = bucket_stats_df.withColumns(
        {"_full_at": cutoff, "stratum_rows": F.sum("_rows").over(stratum_window)}
    )
    candidate_buckets_df = scratch.checkpoint(
        cutoffs_df.filter("_earliest / _rows <= _full_at").drop("_earliest")
    )
    joined_df = lookup_join(
        bucketed_df, candidate_buckets_df, ["_stratum", "_cell"], "inner"
    )
    return joined_df.filter(base_arrival / col("_rows") <= col("_full_at")).select(
        *hashed_df.columns, "stratum_rows"
    )


def _interarrival_time(copy: Column) -> Column:
    """Return the exponential interarrival time of a row's next copy, before scaling by the copies remaining."""
    return -log(
        (shiftrightunsigned(xxhash64("_hash", copy.cast("long")), 11) + 0.5) / 2.0**53
    )
