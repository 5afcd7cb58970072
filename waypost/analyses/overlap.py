"""Vehicle overlap between pairs of locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.tracks import transform_tracks, joined_by_day
from waypost.functions.clock import seconds_between
from waypost.operators.sequences import with_lag_columns


def _filter_to_either_place(
    passages: DataFrame, by: str, place_a: str, place_b: str
) -> DataFrame:
    """Filter to passages at either location that have a plate, adding ``at_a`` and ``at_b`` flags."""
    return (
        passages.filter(F.col(by).isin(place_a, place_b))
        .filter(f"car <> '' AND {by} <> ''")
        .withColumns({"at_a": F.col(by) == place_a, "at_b": F.col(by) == place_b})
    )


def common_vehicles(
    passages: DataFrame, place_a: str, place_b: str, by: str = "area_id"
) -> DataFrame:
    """Find plates seen at both locations, given as values of column ``by``, in one scan and one shuffle."""
    return (
        _filter_to_either_place(passages, by, place_a, place_b)
        .groupBy("car")
        .agg(F.expr("bool_or(at_a) AND bool_or(at_b) AS at_both"))
        .filter("at_both")
        .select("car")
    )


def common_vehicle_visits(
    passages: DataFrame, place_a: str, place_b: str, by: str = "monitor_id"
) -> DataFrame:
    """Return plates seen at both locations, with their passage count at each and the minimum time between the two.

    The closest timestamps are adjacent once passages at both locations are sorted together, so a lag
    avoids a per-plate cross join between the two locations.
    """
    counts_by_time = (
        select_valid_passages(
            _filter_to_either_place(passages, by, place_a, place_b),
            ["car"],
            ["action_time", "at_a", "at_b"],
        )
        .groupBy("car", "action_time")
        .agg(F.expr("count_if(at_a) AS count_a"), F.expr("count_if(at_b) AS count_b"))
    )
    lagged = with_lag_columns(
        counts_by_time,
        ["car"],
        ["action_time"],
        ["action_time", "count_a", "count_b"],
        sliced=True,
    )
    is_simultaneous = F.expr("action_time IS NOT NULL AND count_a > 0 AND count_b > 0")
    is_transition = F.expr(
        "count_a > 0 AND prev_count_b > 0 OR count_b > 0 AND prev_count_a > 0"
    )
    gap = F.when(is_simultaneous, 0).when(
        is_transition, seconds_between("prev_action_time", "action_time")
    )
    return (
        lagged.groupBy("car")
        .agg(
            F.expr("sum(count_a) AS count_a"),
            F.expr("sum(count_b) AS count_b"),
            F.min(gap).alias("closest_seconds"),
        )
        .filter("count_a > 0 AND count_b > 0")
    )


def common_vehicle_tracks(passages: DataFrame, area_a: str, area_b: str) -> DataFrame:
    """Return the full daily track of each plate seen in both areas that day, with its first timestamp in each."""
    areas = {"first_time_a": area_a, "first_time_b": area_b}
    time_cols = {
        name: F.when(F.col("area_id") == area, F.col("action_time"))
        for name, area in areas.items()
    }

    def build_daily_tracks(points: DataFrame, sliced: bool) -> DataFrame:
        return joined_by_day(
            points.withColumns(time_cols),
            sliced,
            *(F.min(name).alias(name) for name in time_cols),
        )

    return transform_tracks(passages, build_daily_tracks, ["area_id"]).dropna(
        subset=list(time_cols)
    )


def area_overlap_matrix(passages: DataFrame) -> DataFrame:
    """Compute exact per-area and shared vehicle counts and the Jaccard index for area pairs that share a vehicle.

    Vehicles are first counted by the set of areas they visit. Only the distinct sets are exploded
    into area pairs, so that step does not grow with the number of vehicles.
    """
    pair_counts = (
        select_valid_passages(passages, ["car", "area_id"])
        .distinct()
        .groupBy("car")
        .agg(F.expr("sort_array(collect_list(area_id)) AS areas"))
        .groupBy("areas")
        .count()
        .selectExpr("count", "areas", "posexplode(areas) AS (place, area_a)")
        .selectExpr(
            "count", "area_a", "explode(slice(areas, place + 1, size(areas))) AS area_b"
        )
        .groupBy("area_a", "area_b")
        .agg(F.expr("sum(count) AS common_count"))
    )
    # An area has the most vehicles in common with itself, so the diagonal is each row's and column's maximum.
    area_totals = (
        F.max("common_count")
        .over(Window.partitionBy(f"area_{side}"))
        .alias(f"vehicles_{side}")
        for side in "ab"
    )
    return (
        pair_counts.select("area_a", "area_b", *area_totals, "common_count")
        .filter("area_a < area_b")
        .withColumn(
            "jaccard", F.expr("common_count / (vehicles_a + vehicles_b - common_count)")
        )
    )
