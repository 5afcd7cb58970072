"""Greedy maximum coverage: select a small set of checkpoints that covers the most vehicles."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.sources.workspace import materialize, tidied


def _vehicle_counts(checkpoint_sets: DataFrame) -> DataFrame:
    exploded = checkpoint_sets.selectExpr("explode(stops) AS monitor_id", "count")
    return exploded.groupBy("monitor_id").agg(F.expr("sum(count) AS vehicle_count"))


@tidied
def coverage_plan(passages: DataFrame, checkpoints: int = 20) -> DataFrame:
    """Greedily select checkpoints by the number of uncovered plates they add, breaking ties by lowest id.

    Passages are scanned once and reduced to the distinct sets of checkpoints visited by a plate. After each
    selection, only newly covered sets are subtracted from the marginal gains, so each set is subtracted once.
    """
    sightings = select_valid_passages(passages, ["car", "monitor_id"])
    checkpoint_sets = sightings.groupBy("car").agg(
        F.collect_set("monitor_id").alias("stops")
    )
    uncovered = materialize(
        checkpoint_sets.groupBy(F.sort_array("stops").alias("stops")).count()
    )
    total_vehicles = uncovered.selectExpr("coalesce(sum(count), 0)").first()[0]
    vehicle_counts = gains = materialize(_vehicle_counts(uncovered))
    selected_gains: dict[str, int] = {}
    while (
        len(selected_gains) < checkpoints
        and sum(selected_gains.values()) < total_vehicles
    ):
        best_id, best_gain = gains.orderBy(
            F.desc("vehicle_count"), "monitor_id"
        ).first()
        selected_gains[best_id] = best_gain
        is_covered = F.array_contains("stops", best_id)
        gain_deltas = uncovered.filter(is_covered).selectExpr(
            "stops", "-count AS count"
        )
        gains = materialize(
            _vehicle_counts(
                gain_deltas.union(
                    gains.selectExpr("array(monitor_id)", "vehicle_count")
                )
            )
        )
        uncovered = uncovered.filter(~is_covered)

    def lookup_by_pick_no(counts: list[int]) -> Column:
        return F.get(F.lit(counts).cast("array<bigint>"), F.expr("int(pick_no) - 1"))

    pick_no = F.array_position(
        F.lit(list(selected_gains)).cast("array<string>"), F.col("monitor_id")
    )
    return (
        vehicle_counts.select(pick_no.alias("pick_no"), "*")
        .filter("pick_no > 0")
        .withColumn("added_count", lookup_by_pick_no(list(selected_gains.values())))
        .withColumn(
            "covered_count",
            lookup_by_pick_no(list(accumulate(selected_gains.values()))),
        )
        .withColumn("covered_share", F.col("covered_count") / max(total_vehicles, 1))
    )
