"""Helpers for checking a Spark job's task counts using small tables."""

from collections.abc import Callable
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.status import SparkStageInfo

from shelfmark.operators import partitions


def get_max_stage_tasks(
    spark: SparkSession, job: Callable[[], object], rows_per_task: int
) -> int:
    """Run `job` with `ROWS_PER_TASK` overridden and return the highest task count of any stage."""
    return max(
        stage.numTasks for stage in collect_job_stages(spark, job, rows_per_task)
    )


def collect_job_stages(
    spark: SparkSession, job: Callable[[], object], rows_per_task: int
) -> list[SparkStageInfo]:
    """Run `job` with `ROWS_PER_TASK` overridden and return its stages, including skipped ones."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(partitions, "ROWS_PER_TASK", rows_per_task):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return [info for info in map(tracker.getStageInfo, stage_ids) if info]
