"""Split a recorded change feed into batches by arrival time to simulate incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_into_loads(
    feed: DataFrame, count: int, time_col: str = "received_at"
) -> list[DataFrame]:
    """Split all rows of a feed into ``count`` batches covering equal, consecutive arrival-time intervals."""
    return [batch for (batch,) in split_feeds_into_loads([feed], count, time_col)]


def split_feeds_into_loads(
    feeds: Sequence[DataFrame], count: int, time_col: str = "received_at"
) -> list[list[DataFrame]]:
    """Return one DataFrame per feed for each of ``count`` equal, consecutive arrival-time intervals."""
    arrival_times = reduce(DataFrame.union, (feed.select(time_col) for feed in feeds))
    min_time, max_time = arrival_times.agg(F.min(time_col), F.max(time_col)).first()
    batches, remaining = [], list(feeds)
    for batch_number in range(1, count):
        cutoff = (
            None
            if min_time is None
            else str(min_time + (max_time - min_time) * batch_number / count)
        )
        in_batch = col(time_col) <= lit(cutoff).cast(
            arrival_times.schema[time_col].dataType
        )
        batches.append([feed.filter(in_batch) for feed in remaining])
        remaining = [feed.filter(~in_batch) for feed in remaining]
    return [*batches, remaining]
