"""Jobs that track vehicles across checkpoints."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses import plates, routes, tracks
from waypost.analyses.tracks import TRIP_PAUSE_SECONDS
from waypost.sources.inputs import Source, read_passages
from waypost.sources.results import ResultTarget, append_result, with_task_id


def vehicle_tracks(
    spark: SparkSession,
    source: Source,
    *,
    task_id: int = 1,
    date_label: str | None = None,
    output: ResultTarget = None
) -> DataFrame:
    """Append each vehicle's time-ordered checkpoints to ``car_track``, labelled with ``date_label`` or today's date."""
    label = date_label or datetime.now(UTC).date().isoformat()
    labelled = with_task_id(
        tracks.vehicle_tracks(read_passages(spark, source)), task_id
    ).withColumn("date", F.lit(label))
    return append_result(labelled, "car_track", output).drop("date")


def daily_vehicle_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Build one track per vehicle and day, so that row size does not grow with the history."""
    return tracks.daily_tracks(read_passages(spark, source))


def repaired_vehicle_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Build each vehicle's track after correcting misread plates and deduplicating repeat reads."""
    return plates.repaired_tracks(read_passages(spark, source))


def repeat_read_removal(
    spark: SparkSession, source: Source, *, max_seconds: int = 5
) -> DataFrame:
    """Deduplicate passages to one row per crossing, merging duplicate rows and repeat camera reads."""
    return tracks.crossings(read_passages(spark, source), max_seconds)


def vehicle_trips(
    spark: SparkSession, source: Source, *, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's track into trips, using ``pause_seconds`` as the inactivity gap."""
    return tracks.vehicle_trips(read_passages(spark, source), pause_seconds)


def origin_destination_matrix(
    spark: SparkSession, source: Source, *, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Count trips between areas by departure hour and compute their mean duration."""
    return tracks.origin_destination_matrix(read_passages(spark, source), pause_seconds)


def checkpoint_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transitions between consecutive checkpoints with their conversion rates, most frequent first."""
    return routes.checkpoint_transitions(read_passages(spark, source))


def link_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute travel times and their reliability between consecutive checkpoints."""
    return routes.link_travel_times(read_passages(spark, source))


def route_conversion_funnel(
    spark: SparkSession,
    source: Source,
    *,
    route: Sequence[str] = ("0001", "0002", "0003", "0004", "0005")
) -> DataFrame:
    """Compute the step-by-step conversion funnel for traffic along a given route of checkpoints."""
    return routes.route_funnel(read_passages(spark, source), route)


def frequent_routes(
    spark: SparkSession,
    source: Source,
    *,
    shortest: int = 3,
    longest: int = 6,
    per_length: int = 100
) -> DataFrame:
    """Return the top routes of each length by vehicle count."""
    return routes.frequent_routes(
        read_passages(spark, source), shortest, longest, per_length
    )
