"""Jobs that analyse speed and congestion."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import rolling, speed
from waypost.sources.inputs import Source, read_passages
from waypost.sources.results import ResultTarget, append_result, with_task_id
from waypost.sources.workspace import materialize


def fastest_passages(
    spark: SparkSession,
    source: Source,
    *,
    checkpoints: int = 3,
    per_checkpoint: int = 10,
    task_id: int = 1,
    output: ResultTarget = None,
) -> DataFrame:
    """Append the fastest passages at the checkpoints with the most high-speed passages to ``top10_speed_detail``."""
    fastest = speed.fastest_passages(
        read_passages(spark, source), checkpoints, per_checkpoint
    )
    report = materialize(with_task_id(fastest.drop("area_id"), task_id))
    append_result(report, "top10_speed_detail", output)
    return report


def speed_band_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all checkpoints by their passage counts in the high, middle and low speed bands."""
    return speed.speed_band_ranking(read_passages(spark, source))


def road_speed_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact speed percentiles for each road and hour of the day."""
    return speed.road_speed_percentiles(read_passages(spark, source))


def congestion_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find historical congestion episodes: periods when traffic at a checkpoint was below half its usual speed."""
    return speed.congestion_episodes(read_passages(spark, source))


def repeat_speeders(
    spark: SparkSession, source: Source, *, min_days: int = 3
) -> DataFrame:
    """Return vehicles with high-speed passages on at least ``min_days`` days, each with its fastest passage."""
    return speed.repeat_speeders(read_passages(spark, source), min_days)


def rolling_speed_history(
    spark: SparkSession,
    source: Source,
    *,
    window_seconds: int = 600,
    slide_seconds: int = 5,
) -> DataFrame:
    """Compute the sliding-window mean speed over the full history, as intervals of constant value."""
    window = rolling.SlidingWindow(window_seconds, slide_seconds)
    return rolling.rolling_speed_history(read_passages(spark, source), window)
