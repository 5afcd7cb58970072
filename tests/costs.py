"""Helpers for measuring Spark execution metrics: shuffle bytes, rows read and task counts."""

from collections import Counter
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tests.comparison import collect_rows


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Return the sorted result rows and the shuffle bytes written. Local mode only."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_written = executor_source.metricRegistry().counter("shuffleBytesWritten")
    baseline = bytes_written.getCount()
    return sorted(collect_rows(build_df())), bytes_written.getCount() - baseline


def measure_rows_read(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[Counter, int]:
    """Return a Counter of the result rows and the number of rows read from files. Local mode only."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    records_read = executor_source.metricRegistry().counter("recordsRead")
    baseline = records_read.getCount()
    return Counter(collect_rows(build_df())), records_read.getCount() - baseline


def measure_task_counts(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[Counter, list[int]]:
    """Return a Counter of the result rows' reprs and the completed task count per stage, in descending order."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = Counter(map(repr, collect_rows(build_df())))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return rows, sorted(
        (
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ),
        reverse=True,
    )
