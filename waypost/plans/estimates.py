"""Approximate jobs that trade a small, known error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import sketches
from waypost.sources.inputs import Source, read_passages
from waypost.sources.tables import SnapshotTable
from waypost.sources.workspace import resolve_output_folder


def distinct_vehicles_approx(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``vehicle_summaries`` per checkpoint and date, and estimate distinct vehicles from those sketches alone."""
    table = SnapshotTable(
        resolve_output_folder(spark, output) / "vehicle_summaries",
        sketches.VEHICLE_SUMMARY_SCHEMA,
    )
    return sketches.distinct_vehicle_estimates(
        table.replace(sketches.vehicle_summaries(read_passages(spark, source)))
    )


def speed_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed per checkpoint and day."""
    return sketches.speed_quantile_estimates(read_passages(spark, source))


def frequent_plates_approx(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find the plates that account for a significant share of an area's passages, with estimated counts."""
    return sketches.frequent_plates(read_passages(spark, source), share)


def checkpoint_overlap_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of vehicles common to each pair of checkpoints."""
    return sketches.checkpoint_overlap_estimates(read_passages(spark, source))
