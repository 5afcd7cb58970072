"""Boundary-value tests for the analyses, using small synthetic inputs and hand-computed expected results.

Times are offsets in seconds from midnight on 2021-02-01. Track tests run with and without hot-key splitting of plates.
"""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from tests.comparison import duckdb_rows, collect_rows
from tests.made_up import make_dataframe, make_passage
from waypost.analyses import (
    cameras,
    companions,
    coverage,
    flow,
    health,
    plates,
    repair,
    roads,
    rolling,
    routes,
    speed,
    tracks,
    vehicles,
)
from waypost.operators.skew import MIN_HOT_ROWS_SETTING
from waypost.sources.inputs import read_passages

HOUR, DAY = 3600, 86_400


def timestamp_at(offset):
    return datetime(2021, 2, 1) + timedelta(seconds=offset)


def day(day_of_month):
    return date(2021, 2, day_of_month)


def make_trip(car, *stops):
    """Build passages for one plate from (checkpoint number, offset in seconds[, speed[, camera]]) tuples."""
    return [
        make_passage(car, f"000{checkpoint}", timestamp_at(offset), *extra_args)
        for checkpoint, offset, *extra_args in stops
    ]


@pytest.fixture
def answer(spark):
    def run_analysis(analysis, passages, *args, **tables):
        lookup_dfs = (
            make_dataframe(spark, table_name, rows)
            for table_name, rows in tables.items()
        )
        return sorted(
            collect_rows(
                analysis(
                    make_dataframe(spark, "passages", passages), *lookup_dfs, *args
                )
            ),
            key=str,
        )

    return run_analysis


@pytest.fixture(params=["whole", "sliced"])
def track_answer(request, answer, configure):
    configure(MIN_HOT_ROWS_SETTING, "1" if request.param == "sliced" else "1000")
    return answer


def test_outage_requires_six_hours_and_fifty_other_passages(answer):
    camera_passages = make_trip(
        "A", *((1, offset, 50, 0) for offset in (0, 6 * HOUR, 12 * HOUR - 1, 19 * HOUR))
    )
    other_camera_stops = (
        [(1, 1, 50, 1)] * 50
        + [(1, 7 * HOUR, 50, 1)] * 50
        + [(1, 13 * HOUR, 50, 1)] * 49
    )
    other_camera_stops += (
        [(1, 19 * HOUR, 50, 1)] + [(1, 20 * HOUR, 50, 1)] * 51 + [(1, 25 * HOUR, 50, 1)]
    )
    assert answer(
        cameras.camera_outages,
        camera_passages + make_trip("B", *other_camera_stops),
        cameras=[("0001", "10010")],
    ) == [
        ("0001", "10010", timestamp_at(0), timestamp_at(6 * HOUR), 50),
        ("0001", "10010", timestamp_at(19 * HOUR), None, 51),
    ]


def test_daily_health_compares_with_previous_available_day(answer):
    rows = make_trip(
        "A",
        (1, 0, 50, 0),
        (1, 1, 50, 1),
        (1, DAY, 50, 0),
        (2, DAY, 50, 0),
        (9, 3 * DAY),
    )
    assert answer(
        health.daily_health,
        rows,
        cameras=[("0001", "10010"), ("0001", "10011"), ("0002", "20010")],
    ) == [
        (day(1), 1, 2, 1, 1, 0, 0),
        (day(2), 1, 2, 1, 1, 1, 1),
        (day(4), 0, 0, 2, 3, 2, 0),
    ]


def test_congestion_episode_spans_midnight_but_not_empty_windows(answer):
    rows = make_trip(
        "A",
        (1, 0, 231),
        (1, DAY - 1, 29),
        (1, DAY, 10),
        (1, DAY + 1200, 0),
        (1, DAY + 1800, 30),
    )
    assert answer(speed.congestion_episodes, rows) == [
        ("0001", timestamp_at(DAY - 600), timestamp_at(DAY + 600), 2, 19, 60),
        ("0001", timestamp_at(DAY + 1200), timestamp_at(DAY + 1800), 1, 0, 60),
    ]


def test_rolling_speed_history_merges_consecutive_equal_values(answer):
    rows = make_trip("A", (1, 0, 30), (1, 599, 35), (1, 1195, 35), (1, 1800, 35))
    assert sorted(answer(rolling.rolling_speed_history, rows)) == [
        ("0001", timestamp_at(5), timestamp_at(595), 30),
        ("0001", timestamp_at(600), timestamp_at(600), 32),
        ("0001", timestamp_at(605), timestamp_at(1795), 35),
        ("0001", timestamp_at(1805), timestamp_at(2400), 35),
    ]


def test_peak_hour_excludes_window_end_and_next_day(answer):
    rows = make_trip(
        "A", *((1, offset) for offset in (0, HOUR, 2 * HOUR - 1, DAY - 1, DAY - 1, DAY))
    )
    peaks = answer(flow.peak_hours, rows)
    assert peaks == [
        ("0001", day(1), 5, timestamp_at(HOUR), 2, 0.4),
        ("0001", day(2), 1, timestamp_at(DAY), 1, 1.0),
    ]


def test_counts_new_returning_and_weekly_vehicles(answer):
    rows = (
        make_trip("A", (1, 0), (1, 1), (2, DAY), (1, 8 * DAY))
        + make_trip("B", (1, DAY - 1))
        + make_trip("C", (1, 7 * DAY))
    )
    assert answer(vehicles.daily_new_vehicles, rows) == [
        ("01", day(1), 2, 2, 0, 2),
        ("01", day(2), 1, 0, 1, 2),
        ("01", day(8), 1, 1, 0, 2),
        ("01", day(9), 1, 0, 0, 2),
    ]


MISREADS = [
    *make_trip("AB1", (1, 0), (2, 100), (2, 105), (2, 111), (4, 300)),
    *make_trip("AB2", (5, 0), (5, 10), (5, 20), (5, 30), (5, 300)),
    *make_trip("AB😀", (3, 900), (3, 900)),
    *make_trip("AB4", (3, 901)),
    *make_trip("XB1", (2, 108)),
    *make_trip("XY1", (2, 108)),
]


def test_misread_matches_rank_by_time_gap_then_plate(answer):
    assert answer(plates.misread_plate_matches, MISREADS) == [
        ("AB😀", "AB1", 600, 2),
        ("XB1", "AB1", 3, 1),
    ]


def test_reassigned_read_can_merge_two_crossings(track_answer):
    assert track_answer(plates.repaired_tracks, MISREADS) == [
        ("AB1", "0001-->0002-->0004-->0003", 4, 8, 3),
        ("AB2", "0005-->0005-->0005-->0005-->0005", 5, 5, 0),
        ("AB4", "0003", 1, 1, 0),
        ("XY1", "0002", 1, 1, 0),
    ]


def test_cloned_plate_requires_three_area_changes_each_within_twenty_seconds(
    track_answer,
):
    cloned_plate_rows = make_trip(
        "A",
        (1, 0),
        (4, 20),
        (1, 41),
        (2, 42),
        (3, DAY - 1),
        (4, DAY),
        (1, DAY + 5),
        (1, DAY + 5),
    )
    rows = cloned_plate_rows + make_trip("B", (1, 0), (4, 1), (1, 2))
    assert track_answer(plates.cloned_plate_suspects, rows) == [
        ("A", 3, 1, timestamp_at(20), timestamp_at(DAY + 5), 2)
    ]


def test_origin_destination_trips_split_on_gaps_over_thirty_minutes(track_answer):
    rows = make_trip(
        "A", (1, 0), (4, 1800), (5, 3601), (5, 3700), (2, DAY + 3599), (6, DAY + 3600)
    )
    matrix = track_answer(
        tracks.origin_destination_matrix, rows + make_trip("B", (2, HOUR), (1, HOUR))
    )
    assert matrix == [("01", "01", 1, 1, 1, 0.0), ("01", "02", 0, 2, 1, 900.5)]


def test_routes_rank_by_vehicles_and_then_by_occurrences(track_answer):
    rows = make_trip(
        "A", *zip((2, 1, 1, 2, 1, 2), range(0, 9 * HOUR, HOUR))
    ) + make_trip("B", (5, 0), (6, 1), (7, 2))
    assert track_answer(
        routes.frequent_routes, rows + make_trip("C", (5, 0), (6, 1), (7, 2)), 3, 3
    ) == [
        (3, 1, ["0005", "0006", "0007"], 2, 2),
        (3, 2, ["0002", "0001", "0002"], 1, 2),
        (3, 3, ["0001", "0002", "0001"], 1, 1),
    ]


def test_daily_tracks_split_at_midnight(track_answer):
    rows = make_trip("A", (2, DAY - 1), (1, DAY - 1), (3, 0), (4, DAY), (4, DAY))
    expected = [("A", day(1), "0003-->0001-->0002"), ("A", day(2), "0004-->0004")]
    assert track_answer(tracks.daily_tracks, rows) == expected


def test_message_is_late_or_early_only_beyond_one_minute(spark):
    line = make_passage("A", "0001", timestamp_at(100)).line()
    messages_df = make_dataframe(
        spark,
        "passage_lines",
        [
            (1, timestamp_at(100 + delay), line)
            for delay in (60, 60.5, -60, -60.25, -61)
        ],
    )
    assert collect_rows(cameras.camera_feed_delays(messages_df)) == [
        ("0001", "10010", 5, 1, 2, -61.0, 60.5)
    ]


def test_section_speed_at_tolerance_is_not_flagged(track_answer):
    road_links = [
        ("0001", "0002", 1000, 30),
        ("0001", "0002", 2000, 50),
        ("0001", "0002", 10, 0),
    ]
    rows = make_trip("A", (1, 0), (2, 60)) + make_trip(
        "B", (1, 0, 60), (2, 50, "ERR"), (1, 51), (2, 51)
    )
    rows += make_trip("C", (1, 0, 10), (1, 0, 61), (2, 40, 10))
    assert track_answer(roads.section_speeding, rows, road_links=road_links) == [
        (
            "B",
            timestamp_at(0),
            timestamp_at(50),
            "0001",
            "0002",
            1000,
            50,
            72.0,
            60,
            True,
        ),
        (
            "C",
            timestamp_at(0),
            timestamp_at(40),
            "0001",
            "0002",
            1000,
            50,
            90.0,
            61,
            False,
        ),
    ]


def test_capture_rates_use_only_unambiguous_paths(track_answer):
    road_links = [
        (f"000{src}", f"000{dst}", None, None)
        for src, dst in ("12", "23", "34", "35", "46", "56")
    ]
    rows = make_trip(
        "A", (1, DAY - 1), (2, DAY), (2, DAY + 1), (3, DAY + 1799), (6, DAY + 1800)
    )
    rows += make_trip("B", (1, 0), (3, 9), (1, 20), (3, 30)) + make_trip(
        "C", (1, 0), (1, 100), (3, 1801)
    )
    assert track_answer(roads.capture_rates, rows, road_links=road_links) == [
        ("0002", day(1), 1, 2, 1 / 3)
    ]


def test_detours_use_shortest_paths_between_passages(track_answer):
    lengths = {"12": 100, "23": 200, "13": 250, "34": 50, "41": 1000, "45": 0}
    road_links = [
        (f"000{src}", f"000{dst}", length, None)
        for (src, dst), length in lengths.items()
    ]
    road_links.append(("0001", "0002", 900, 50))
    rows = make_trip(
        "A",
        (1, 0),
        (2, 1800),
        (2, 1800),
        (4, HOUR),
        (1, HOUR + 1801),
        (3, HOUR + 1802),
        (1, 2 * HOUR + 2),
    )
    rows += make_trip("B", (1, 0), (5, 1), (2, 2), (2, DAY), (2, DAY + 1))
    assert track_answer(roads.trip_detours, rows, road_links=road_links) == [
        ("A", timestamp_at(0), "0001", "0004", 350, 300, 50),
        ("A", timestamp_at(HOUR + 1801), "0001", "0001", 1300, 0, 1300),
        ("B", timestamp_at(0), "0001", "0002", None, 100, None),
    ]


def test_location_repair_uses_registry_and_strict_majority_vote(answer):
    locations = [
        location.split(",")
        for location in ("1,a,r,x", "1,a,r,y", "9,a,s,", ",shared,s,x", "2,a,,z")
    ]
    rows = [
        ("d", checkpoint, camera, "", "t", "v", road, area)
        for checkpoint, camera, road, area in locations
    ]
    registry = [("1", "a"), ("1", "a"), ("1", "shared"), ("2", "shared")]
    repaired = answer(repair.repaired_locations, rows, cameras=registry)
    assert [(row[1], *row[6:]) for row in repaired] == [
        ("1", "r", "x", ""),
        ("1", "r", "y", ""),
        ("1", "r", None, "monitor_id,road_id"),
        ("2", None, "z", ""),
        (None, "s", "x", ""),
    ]
    assert answer(repair.repaired_locations, repaired, cameras=registry) == [
        (*row[:8], "") for row in repaired
    ]


@pytest.mark.parametrize("checkpoints", [2, 20])
def test_coverage_plan_matches_greedy_reference(spark, awkward, checkpoints):
    cars_by_checkpoint = defaultdict(set)
    passages_sql = "SELECT monitor_id, car FROM plain WHERE monitor_id IS NOT NULL AND car IS NOT NULL"
    for checkpoint, car in duckdb_rows(awkward, passages_sql):
        cars_by_checkpoint[checkpoint].add(car)
    all_cars, covered, expected = set.union(*cars_by_checkpoint.values()), set(), []
    while covered != all_cars and len(expected) < checkpoints:
        best = min(
            cars_by_checkpoint,
            key=lambda checkpoint: (
                -len(cars_by_checkpoint[checkpoint] - covered),
                checkpoint,
            ),
        )
        marginal_gain, covered = (
            len(cars_by_checkpoint[best] - covered),
            covered | cars_by_checkpoint[best],
        )
        expected.append(
            (
                len(expected) + 1,
                best,
                len(cars_by_checkpoint[best]),
                marginal_gain,
                len(covered),
                len(covered) / len(all_cars),
            )
        )
    assert (
        sorted(
            collect_rows(
                coverage.coverage_plan(read_passages(spark, awkward), checkpoints)
            )
        )
        == expected
    )


def test_companions_match_brute_force_with_six_equal_volume_checkpoints(answer):
    rng = random.Random(5)
    stops_by_car = {
        f"P{plate:02d}": [*range(1, 7), *rng.sample([7, 8, 9], plate % 3)]
        for plate in range(60)
    }
    times_by_car = {
        car: {stop: 100 * stop + rng.randrange(25) for stop in stops}
        for car, stops in stops_by_car.items()
    }
    expected = []
    for a, b in combinations(times_by_car, 2):
        time_pairs = [
            (times_by_car[a][stop], times_by_car[b][stop])
            for stop in times_by_car[a].keys() & times_by_car[b].keys()
        ]
        if (
            len(
                cooccurrence_times := [
                    min(pair) for pair in time_pairs if max(pair) - min(pair) <= 5
                ]
            )
            >= 5
        ):
            expected.append(
                (
                    a,
                    b,
                    len(cooccurrence_times),
                    len(cooccurrence_times),
                    timestamp_at(min(cooccurrence_times)),
                    timestamp_at(max(cooccurrence_times)),
                )
            )
    rows = [
        row
        for car, stop_times in times_by_car.items()
        for row in make_trip(car, *stop_times.items())
    ]
    assert expected and answer(companions.companion_vehicles, rows) == expected
