"""Check approximate jobs against exact results, within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from itertools import combinations

from tests.comparison import duckdb_rows, collect_rows
from tests.made_up import make_dataframe, make_passage
from waypost.analyses import sketches
from waypost.analyses.similarity import similar_vehicles
from waypost.plans import estimates, investigations


def test_distinct_vehicle_estimates_at_every_cube_level(spark, city):
    exact_sql = """
        SELECT monitor_id, date, count(*), count(DISTINCT car) FROM typed
        WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND date IS NOT NULL
        GROUP BY CUBE (monitor_id, date)
    """
    expected = {row[:3]: row[3] for row in duckdb_rows(city, exact_sql)}
    actual = {
        row[:3]: row[3]
        for row in collect_rows(estimates.distinct_vehicles_approx(spark, city))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(0.05 * count, 2)
        for key, count in expected.items()
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    """Checkpoint m records the vehicles whose ID is a multiple of m."""
    num_vehicles = 240_000
    passages_df = (
        spark.range(num_vehicles)
        .selectExpr("id", "explode(array(1, 2, 3, 500)) AS m")
        .filter("id % m = 0")
        .selectExpr(
            "string(id) AS car", "string(m) AS monitor_id", "'2021-02-01' AS date"
        )
    )
    summaries_df = sketches.vehicle_summaries(passages_df)
    for checkpoint, _, _, estimate in collect_rows(
        sketches.distinct_vehicle_estimates(summaries_df)
    ):
        assert abs(estimate * int(checkpoint or 1) / num_vehicles - 1) <= 0.05
    for a, b, estimate in collect_rows(
        sketches.checkpoint_overlap_estimates(passages_df)
    ):
        cars_a = set(range(0, num_vehicles, int(a)))
        cars_b = set(range(0, num_vehicles, int(b)))
        assert abs(estimate - len(cars_a & cars_b)) <= 0.1 * len(
            cars_a & cars_b
        ) + 0.005 * len(cars_a | cars_b)


def test_checkpoint_overlap_covers_every_pair(spark, small_city):
    cars_sql = "SELECT monitor_id, list(car) FROM plain WHERE car IS NOT NULL AND monitor_id IS NOT NULL GROUP BY ALL"
    cars_by_checkpoint = {
        checkpoint: set(cars) for checkpoint, cars in duckdb_rows(small_city, cars_sql)
    }
    expected = [
        (a, b, len(cars_by_checkpoint[a] & cars_by_checkpoint[b]))
        for a, b in combinations(sorted(cars_by_checkpoint), 2)
    ]
    assert (
        sorted(collect_rows(estimates.checkpoint_overlap_approx(spark, small_city)))
        == expected
    )


def test_speed_quantiles_are_within_rank_error(spark, city):
    exact_sql = """
        SELECT monitor_id, date, list_sort(list(speed)) FROM typed
        WHERE monitor_id IS NOT NULL AND date IS NOT NULL AND speed IS NOT NULL
        GROUP BY monitor_id, date
    """
    speeds_by_group = {row[:2]: row[2] for row in duckdb_rows(city, exact_sql)}
    actual = collect_rows(estimates.speed_quantiles_approx(spark, city))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(speeds)) for key, speeds in speeds_by_group.items()
    )
    for checkpoint, day, count, *quantiles in actual:
        for probability, speed in zip((0.5, 0.85, 0.99), quantiles):
            min_rank = bisect_left(speeds_by_group[checkpoint, day], speed) + 1
            max_rank = bisect_right(speeds_by_group[checkpoint, day], speed)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    plate_expr = """CASE WHEN id % 4 = 3 THEN 'dummy' WHEN id % 1000 = 0 THEN 'at_limit' WHEN id % 2500 = 1 THEN 'below'
                    ELSE string(id) END AS car"""
    passages_df = spark.range(num_rows, numPartitions=3).selectExpr(
        "'01' AS area_id", plate_expr
    )
    actual = {
        car: (estimate, total)
        for _, car, estimate, total in collect_rows(
            sketches.frequent_plates(passages_df)
        )
    }
    assert actual.keys() == {"dummy", "at_limit"}
    for car, count in (("dummy", num_rows / 4), ("at_limit", num_rows / 1000)):
        assert (
            actual[car][1] == num_rows
            and abs(actual[car][0] - count) <= 0.0005 * num_rows
        )


def test_frequent_plates_of_small_areas_are_exact(spark, awkward):
    exact_sql = """
        SELECT area_id, car, count(*) AS reads, (sum(count(*)) OVER (PARTITION BY area_id))::BIGINT AS total
        FROM plain WHERE car IS NOT NULL AND area_id IS NOT NULL
        GROUP BY area_id, car
        QUALIFY 1000 * reads >= total
    """
    assert sorted(
        collect_rows(estimates.frequent_plates_approx(spark, awkward))
    ) == sorted(duckdb_rows(awkward, exact_sql))


def test_similar_vehicles_have_high_recall_and_no_false_positives(spark, city):
    itineraries_sql = "SELECT car, list(DISTINCT action_time::DATE || monitor_id) FROM tracked GROUP BY car"
    itineraries = {
        car: set(itinerary)
        for car, itinerary in duckdb_rows(city, itineraries_sql)
        if len(itinerary) >= 20
    }
    jaccard_scores = (
        (
            a,
            b,
            len(itineraries[a] & itineraries[b]) / len(itineraries[a] | itineraries[b]),
        )
        for a, b in combinations(sorted(itineraries), 2)
    )
    expected = {score for score in jaccard_scores if score[2] >= 0.6}
    actual = collect_rows(investigations.similar_vehicles_approx(spark, city))
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0
    assert set(actual) <= expected


def test_similar_vehicles_returns_all_pairs_for_duplicate_itineraries(spark):
    def make_daily_passages(car, days):
        return [
            make_passage(car, "0001", datetime(2021, 1, 1) + timedelta(days=day))
            for day in days
        ]

    days_by_car = {
        "A": range(20),
        "B": range(20),
        "C": range(20),
        "X": range(25),
        "Y": range(25),
        "short": range(19),
    }
    rows = [
        row
        for car, days in days_by_car.items()
        for row in make_daily_passages(car, days) * 2
    ]
    expected = [
        (a, b, len(days_by_car[a]) / len(days_by_car[b]))
        for a, b in combinations("ABCXY", 2)
    ]
    assert (
        sorted(collect_rows(similar_vehicles(make_dataframe(spark, "passages", rows))))
        == expected
    )
