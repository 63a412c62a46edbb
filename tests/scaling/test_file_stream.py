"""Scaling tests for streaming ingestion of many small order files."""

from __future__ import annotations

import json

from tests.support import line
from tillwright.sources.schemas import ORDER_SOURCE_SCHEMA
from tillwright.streaming.order_files import STREAMED_ORDERS, ingest_order_files
from tillwright.warehouse.store import Warehouse


def test_micro_batch_uses_far_fewer_tasks_than_files(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.unset(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    warehouse = Warehouse.temporary(isolated_spark)
    for i in range(300):
        record = dict(
            zip(ORDER_SOURCE_SCHEMA.names, line(row_id=i).values(), strict=True)
        )
        (tmp_path / f"{i}.json").write_text(json.dumps(record))
    stream = ingest_order_files(warehouse, str(tmp_path)).start("0 seconds")
    stream.processAllAvailable()
    stream.stop()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(stream.runId)))
    assert (
        0
        < sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < 100
    )
    assert warehouse.read(STREAMED_ORDERS).count() == 300
