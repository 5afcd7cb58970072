"""Approximate aggregations using fixed-size sketches, for when exact distinct counts would shuffle too much data."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.operators.joins import broadcast_if_small, spread
from waypost.operators.ranking import with_global_row_number

VEHICLE_SUMMARY_SCHEMA = (
    "monitor_id string, date date, passage_count bigint, vehicles binary"
)

# Base-2 logarithms of the sketch sizes, giving standard errors of about 0.8% (HLL) and 1.1% (theta).
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MERGE_GROUPS = 64


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and a salt derived from the partition id, so no single task merges all of a key's sketches."""
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        key, "merge_group"
    )


def vehicle_summaries(passages: DataFrame) -> DataFrame:
    """Compute the exact ``passage_count`` and a HyperLogLog sketch of ``vehicles`` per checkpoint and date."""
    return (
        select_valid_passages(passages, ["monitor_id", "date", "car"])
        .groupBy("monitor_id", "date")
        .agg(
            F.expr("count(*) AS passage_count"),
            F.hll_sketch_agg("car", HLL_LG_CONFIG_K).alias("vehicles"),
        )
    )


def distinct_vehicle_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles over a cube of checkpoint and date. Rolled-up dimensions are null."""
    # A cube over empty input returns no rows, so add a zero-count row to guarantee a grand total.
    zero_count_row = summaries.sparkSession.sql("SELECT 0L AS passage_count")
    return (
        summaries.unionByName(zero_count_row, allowMissingColumns=True)
        .cube("monitor_id", "date")
        .agg(
            F.expr("sum(passage_count) AS passage_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(vehicles)) AS vehicle_estimate"),
            F.expr("grouping_id() = 3 AS is_total"),
        )
        .filter("passage_count > 0 OR is_total")
        .drop("is_total")
    )


def speed_quantile_estimates(passages: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed per checkpoint and date."""
    return (
        select_valid_passages(passages, ["monitor_id", "date", "speed"])
        .groupBy("monitor_id", "date")
        .agg(
            F.expr("count(*) AS passage_count"),
            F.percentile_approx("speed", [0.5, 0.85, 0.99], QUANTILE_ACCURACY).alias(
                "speeds"
            ),
        )
        .selectExpr(
            "*",
            "speeds[0] AS p50_speed",
            "speeds[1] AS p85_speed",
            "speeds[2] AS p99_speed",
        )
        .drop("speeds")
    )


def frequent_plates(passages: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all plates with at least ``share`` of an area's passages, and none with less than half that share.

    Counts come from a frequent-items sketch that overestimates by at most a quarter of the share.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1: {share}")
    max_items = math.ceil(12 / share)
    return (
        _group_by_salted_key(
            select_valid_passages(passages, ["area_id", "car"]), "area_id"
        )
        .agg(
            F.expr("count(*) AS passages"),
            F.expr(f"approx_top_k_accumulate(car, {max_items}) AS plates"),
        )
        .groupBy("area_id")
        .agg(
            F.expr("sum(passages) AS area_passages"),
            F.expr(f"approx_top_k_combine(plates, {max_items}) AS plates"),
        )
        .selectExpr(
            "area_id",
            "area_passages",
            f"inline(approx_top_k_estimate(plates, {math.ceil(2 / share)}))",
        )
        .filter(F.col("count") / F.col("area_passages") >= share)
        .selectExpr(
            "area_id", "item AS car", "count AS count_estimate", "area_passages"
        )
    )


def checkpoint_overlap_estimates(passages: DataFrame) -> DataFrame:
    """Estimate the number of common vehicles for every pair of checkpoints.

    Passages are aggregated into one theta sketch per checkpoint, which avoids a self-join on vehicle.
    The sketches are then paired by joining on row number, and each pair is intersected.
    """
    sketches = (
        _group_by_salted_key(
            select_valid_passages(passages, ["monitor_id", "car"]), "monitor_id"
        )
        .agg(F.theta_sketch_agg("car", THETA_LG_NOM_ENTRIES).alias("vehicles"))
        .groupBy("monitor_id")
        .agg(F.theta_union_agg("vehicles", THETA_LG_NOM_ENTRIES).alias("vehicles"))
    )
    indexed_sketches = with_global_row_number(sketches, ["monitor_id"], "number")
    sketch_pairs = (
        spread(indexed_sketches.filter("number > 1"), "number")
        .selectExpr(
            "monitor_id AS monitor_b",
            "vehicles AS vehicles_b",
            "explode(sequence(1, number - 1)) AS number",
        )
        .join(broadcast_if_small(indexed_sketches), "number")
    )
    return sketch_pairs.selectExpr(
        "monitor_id AS monitor_a",
        "monitor_b",
        "theta_sketch_estimate(theta_intersection(vehicles, vehicles_b)) AS common_estimate",
    )
