"""Replay recorded feeds and archived uploads through a streaming job in arrival order.

The query stops after each load and resumes from its checkpoint for the next, as it would when
run by a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tillwright import scratch
from tillwright.incremental.loads import split_into_loads
from tillwright.operators.sizes import input_bytes, shuffle_partitions
from tillwright.sources import archive, landing
from tillwright.streaming.jobs import StreamJob, read_feed

DEFAULT_NUM_LOADS = 3
# Each state partition writes files in every batch, so small feeds use fewer partitions than the session default.
FEED_BYTES_PER_PARTITION = 1 << 20


def replay_feeds(
    job_factory: Callable[..., StreamJob],
    *feeds: DataFrame,
    num_loads: int = DEFAULT_NUM_LOADS,
) -> None:
    """Replay each feed through its own input directory. ``job_factory`` receives one stream per feed."""
    spark = feeds[0].sparkSession
    input_dirs = [scratch.create_temp_dir(spark, "inbox") for _ in feeds]
    job = job_factory(
        *(
            read_feed(spark, input_dir, feed.schema)
            for input_dir, feed in zip(input_dirs, feeds, strict=True)
        )
    )
    target_partitions = 2 + sum(map(input_bytes, feeds)) // FEED_BYTES_PER_PARTITION
    job = replace(
        job, state_partitions=min(target_partitions, shuffle_partitions(job.rows))
    )
    for feed_loads in zip(
        *(split_into_loads(feed, num_loads) for feed in feeds), strict=True
    ):
        for input_dir, load in zip(input_dirs, feed_loads, strict=True):
            load.write.parquet(input_dir, mode="append")
        job.catch_up()


def replay_uploads(
    job_factory: Callable[[str], StreamJob],
    uploads: DataFrame,
    source: landing.Source,
    num_loads: int = DEFAULT_NUM_LOADS,
) -> str:
    """Replay uploads through a new landing directory. Its path is passed to ``job_factory`` and returned."""
    landing_dir = scratch.create_temp_dir(uploads.sparkSession, "landing")
    job = job_factory(landing_dir)
    for load in split_into_loads(uploads, num_loads, "landed_at"):
        archive.restore(load, landing_dir, source)
        job.catch_up()
    return landing_dir
