"""Clustering of vehicles by time-of-day usage."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import utc_hour
from waypost.sources.workspace import materialize

HOURS_PER_PERIOD = 3
PERIODS = 24 // HOURS_PER_PERIOD
CENTRE_SCHEMA = "cluster_no bigint, vehicle_count bigint, centre array<double>"
MAX_ITERATIONS = 40

_log = logging.getLogger(__name__)


def build_usage_profiles(passages: DataFrame, min_passages: int = 20) -> DataFrame:
    """Build each vehicle's ``profile``: the share of its passages in each three-hour period of the day."""
    shares = (
        f"count_if(hour div {HOURS_PER_PERIOD} = {period}) / count(*)"
        for period in range(PERIODS)
    )
    return (
        select_valid_passages(passages, ["car", "action_time"])
        .withColumn("hour", utc_hour("action_time"))
        .groupBy("car")
        .agg(
            F.expr("count(*) AS passage_count"),
            F.expr(f"array({', '.join(shares)}) AS profile"),
        )
        .filter(F.col("passage_count") >= min_passages)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a ``cluster_no`` to each profile using k-means."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0).cast("bigint"))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3, solver="row"
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        _log.warning(
            "k-means stopped after %d iterations and may not have converged",
            MAX_ITERATIONS,
        )
    return model.transform(vectors).selectExpr(
        *profiles.columns, "bigint(prediction) AS cluster_no"
    )


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute the size and mean profile of each cluster."""
    means = (F.avg(F.col("profile")[period]) for period in range(PERIODS))
    return clustered.groupBy("cluster_no").agg(
        F.expr("count(*) AS vehicle_count"), F.array(*means).alias("centre")
    )
