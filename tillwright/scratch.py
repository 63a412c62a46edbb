"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing here lives on an executor's own disk, so a job survives the loss of any executor.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwright import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_root_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _root_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _local_root(sc.master))
    return sc.getCheckpointDir()


def _local_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tillwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is removed when the application ends."""
    return filesystem.make_temp_folder(spark, shared_root(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and truncate the lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and compute the global aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get
