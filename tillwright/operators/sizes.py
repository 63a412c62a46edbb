"""Size estimates used to decide whether a DataFrame can be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwright import filesystem, scratch

# The size Spark reports for an input that it cannot estimate.
UNKNOWN_SIZE = 2**63 - 1
# Column pruning and compression are not expected to shrink an input by more than this factor.
MAX_SHRINK_FACTOR = 16


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and checkpoints that ``rows`` reads, without triggering a Spark job.

    Spark's own estimate multiplies the sizes of joined tables and keeps that product after a
    checkpoint, so checkpoints are measured on storage instead.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for index in range(leaves.size()):
        leaf = leaves.apply(index)
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            total_bytes += filesystem.get_folder_size(
                rows.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        else:
            total_bytes += int(leaf.stats().sizeInBytes())
    return total_bytes


def is_small(rows: DataFrame) -> bool:
    """Whether all input of ``rows`` fits within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_small_when_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows``, a projection of a larger input, fits the broadcast threshold once materialized.

    Unless the input size rules that out, the rows are written to a temporary folder and measured there.
    """
    spark = rows.sparkSession
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    if input_bytes(rows) > MAX_SHRINK_FACTOR * threshold:
        return False
    with filesystem.transient_folder(
        spark, scratch.shared_root(spark), "measured"
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        return filesystem.get_folder_size(spark, temp_dir) <= threshold


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is an unfiltered scan of one table or checkpoint, so a copy would have no fewer rows."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "SubqueryAlias"):
        plan = plan.child()
    return plan.children().isEmpty()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before any coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame, bytes_per_partition: int) -> int:
    """Return a shuffle partition count that allows at most ``bytes_per_partition`` of input per partition."""
    total_bytes = input_bytes(rows)
    return max(
        shuffle_partitions(rows),
        total_bytes // bytes_per_partition + 1 if total_bytes < UNKNOWN_SIZE else 1,
    )
