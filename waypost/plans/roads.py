"""Jobs that compare vehicle tracks with the road map."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import roads
from waypost.analyses.tracks import TRIP_PAUSE_SECONDS
from waypost.sources.inputs import Source, read_passages, read_road_links


def section_speeding(
    spark: SparkSession, source: Source, *, tolerance_percent: int = 20
) -> DataFrame:
    """Find transitions well over the road link's speed limit, flagging violations missed by cameras at both ends."""
    return roads.section_speeding(
        read_passages(spark, source), read_road_links(spark, source), tolerance_percent
    )


def checkpoint_capture_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of passing vehicles recorded per checkpoint and day."""
    return roads.capture_rates(
        read_passages(spark, source), read_road_links(spark, source)
    )


def trip_detours(
    spark: SparkSession, source: Source, *, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Compute each trip's distance and its excess over the shortest path from origin to destination."""
    return roads.trip_detours(
        read_passages(spark, source), read_road_links(spark, source), pause_seconds
    )
