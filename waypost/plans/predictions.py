"""Jobs that train a model on data before a cutoff date and return predictions alongside actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waypost.models import (
    flow_forecast,
    next_checkpoint,
    speeding_risk,
    speeds,
    travel_times,
    usage_clusters,
)
from waypost.sources.inputs import Source, read_passages
from waypost.sources.tables import SnapshotTable
from waypost.sources.workspace import resolve_output_folder

CUTOFF = date(2021, 2, 11)


def hourly_flow_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    training_days: int = 12,
    forecast_days: int = 2
) -> DataFrame:
    """Forecast each checkpoint's hourly flow for the next ``forecast_days`` days."""
    return flow_forecast.forecast_hourly_flow(
        read_passages(spark, source), cutoff, training_days, forecast_days
    )


def next_checkpoint_prediction(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each vehicle's next checkpoint."""
    return next_checkpoint.predict_next_checkpoints(
        read_passages(spark, source), cutoff
    )


def travel_time_prediction(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each vehicle's travel time to its next checkpoint."""
    return travel_times.predict_travel_times(read_passages(spark, source), cutoff)


def missing_speed_estimation(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute missing speed measurements and evaluate the estimates on the held-out days."""
    return speeds.estimate_speeds(read_passages(spark, source), cutoff)


def speeding_risk_scores(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = 2,
    min_passages: int = 10
) -> DataFrame:
    """Predict each vehicle's probability of a high-speed passage in the next ``horizon_days`` days."""
    return speeding_risk.predict_speeding_risk(
        read_passages(spark, source), cutoff, horizon_days, min_passages
    )


def vehicle_usage_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    min_passages: int = 20,
    output: str | None = None
) -> DataFrame:
    """Cluster vehicles by time-of-day usage and write the centres to ``usage_cluster_centres``."""
    profiles = usage_clusters.build_usage_profiles(
        read_passages(spark, source), min_passages
    )
    clustered = usage_clusters.cluster_profiles(profiles, clusters)
    centres_table = SnapshotTable(
        resolve_output_folder(spark, output) / "usage_cluster_centres",
        usage_clusters.CENTRE_SCHEMA,
    )
    centres_table.replace(usage_clusters.compute_cluster_centres(clustered))
    return clustered.drop("profile")
