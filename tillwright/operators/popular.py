"""Selection of a large lookup table's most frequently matched rows for a partial broadcast join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillwright import filesystem, scratch
from tillwright.operators.columns import quoted

# Keys with equal frequency are hashed into this many buckets, and as many buckets as still fit are selected.
NUM_HASH_BUCKETS = 1 << 20


def select_hot_key_rows(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame | None:
    """Return the lookup rows whose keys are most frequent in ``keys_df``, up to the broadcast threshold.

    Returns None if broadcasting is disabled. ``keys_df`` must contain only the key columns.
    Rows with the same key are included or excluded together.
    """
    spark = lookup_df.sparkSession
    columns = list(map(quoted, lookup_df.columns))
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    if broadcast_threshold <= 0:
        return None
    key_counts_df = keys_df.groupBy(*map(quoted, keys_df.columns)).agg(
        count("*").alias("_uses")
    )
    joined_df = lookup_df.join(key_counts_df.hint("shuffle_hash"), keys_df.columns)
    temp_path = f"{scratch.create_temp_dir(spark, 'popular')}/rows"
    joined_df.write.parquet(temp_path)
    candidates_df = spark.read.schema(joined_df.schema).parquet(temp_path)

    # Safe to collect: n key occurrences yield fewer than sqrt(2 n) distinct frequencies.
    row_bytes = (
        octet_length(concat_ws(",", *(col(name).cast("string") for name in columns)))
        + 1
    )
    sizes_by_frequency = sorted(
        candidates_df.groupBy("_uses").agg(F.sum(row_bytes)).collect(), reverse=True
    )
    remaining_bytes = (
        sum(size for _, size in sizes_by_frequency)
        * broadcast_threshold
        / filesystem.get_folder_size(spark, temp_path)
    )
    for frequency, size in sizes_by_frequency:
        if size > remaining_bytes:
            is_sampled = pmod(
                xxhash64(*map(quoted, keys_df.columns)), lit(NUM_HASH_BUCKETS)
            ) < int(NUM_HASH_BUCKETS * remaining_bytes / size)
            return candidates_df.filter(
                (col("_uses") > frequency) | ((col("_uses") == frequency) & is_sampled)
            ).select(*columns)
        remaining_bytes -= size
    return candidates_df.select(*columns)
