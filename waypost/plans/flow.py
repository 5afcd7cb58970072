"""Traffic volume jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import flow, sql_reports
from waypost.sources.inputs import Source, read_passages
from waypost.sources.results import ResultTarget, append_result, with_task_id


def checkpoint_flow_ranking(
    spark: SparkSession,
    source: Source,
    *,
    task_id: int = 1,
    output: ResultTarget = None
) -> DataFrame:
    """Rank all checkpoints by passage count and append the counts to ``topn_monitor_car_count``."""
    ranking_df = with_task_id(flow.flow_ranking(read_passages(spark, source)), task_id)
    append_result(ranking_df, "topn_monitor_car_count", output)
    return ranking_df


def busiest_checkpoint_passages(
    spark: SparkSession,
    source: Source,
    *,
    checkpoints: int = 3,
    task_id: int = 1,
    output: ResultTarget = None
) -> DataFrame:
    """Append every passage at the busiest checkpoints to ``topn_monitor_detail_info``."""
    passages_df = flow.busiest_checkpoint_passages(
        read_passages(spark, source), checkpoints
    )
    return append_result(
        with_task_id(passages_df, task_id), "topn_monitor_detail_info", output
    )


def top_roads_per_area(
    spark: SparkSession, source: Source, *, roads: int = 3
) -> DataFrame:
    """Return the busiest roads per area, including ties, using Spark SQL."""
    return sql_reports.top_roads_per_area(read_passages(spark, source), roads)


def traffic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up flow, distinct vehicles and speed from individual checkpoints to the whole city."""
    return flow.traffic_rollup(read_passages(spark, source))


def checkpoint_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the busiest 60-minute window per checkpoint and day."""
    return flow.peak_hours(read_passages(spark, source))


def hourly_flow_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2021, 1, 30),
    days: int = 14
) -> DataFrame:
    """Find the hours in a date range when a checkpoint's flow was far above or below its baseline."""
    return flow.hourly_flow_anomalies(read_passages(spark, source), first_day, days)
