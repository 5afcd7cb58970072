"""Scalability tests: shuffle volume scales with input size while the data per task stays bounded."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.comparison import collect_rows
from tests.costs import measure_shuffle_bytes, measure_task_counts
from tests.made_up import make_dataframe, make_passage
from waypost.analyses import (
    cameras,
    companions,
    plates,
    roads,
    routes,
    similarity,
    tracks,
)
from waypost.incremental.history import PassageHistory
from waypost.models.travel_times import predict_travel_times
from waypost.operators import meetings
from waypost.sources.folders import Folder

START = datetime(2021, 2, 10, 8)


def rush_hour(spark):
    """Build synthetic passages where 400 plates pass four checkpoints together and only three stay close at a fifth."""
    rows = []
    for plate in range(400):
        seconds = [0, 60, 120, 180, 240 + plate * (5 if plate < 3 else 20)]
        rows += [
            make_passage(f"P{plate:03d}", f"000{n}", START + timedelta(seconds=s))
            for n, s in enumerate(seconds)
        ]
    return make_dataframe(spark, "passages", rows)


def test_companion_vehicles_does_not_shuffle_incidental_co_occurrences(spark):
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: companions.companion_vehicles(rush_hour(spark))
    )
    assert actual == [
        ("P000", "P001", 5, 5, START, START + timedelta(seconds=240)),
        ("P001", "P002", 5, 5, START, START + timedelta(seconds=245)),
    ]
    assert shuffle_bytes < 500_000


@pytest.mark.parametrize(("max_seconds", "min_checkpoints"), [(5, 4), (0, 1)])
def test_companion_vehicles_matches_brute_force_across_blocks_batches_and_split_plates(
    spark, monkeypatch, max_seconds, min_checkpoints
):
    for name, value in {
        "BLOCK_ROWS": 70,
        "PLATE_ROWS": 20,
        "PORTION_MEETINGS": 30,
    }.items():
        monkeypatch.setattr(meetings, name, value)
    # Synthetic plates, including two hot keys, with timestamps on both sides of the Unix epoch.
    rng = random.Random(3)
    start = datetime(1969, 12, 31, 23, 59, 30)
    cars = [f"P{plate}" for plate in range(30)] * 10 + ["dummy", "other dummy"] * 90
    sightings = [
        (car, f"000{rng.randrange(8)}", start + timedelta(seconds=rng.randrange(60)))
        for car in cars
    ]
    co_occurrences = defaultdict(list)
    for (a, checkpoint, time), (b, other_checkpoint, other_time) in combinations(
        sorted(set(sightings)), 2
    ):
        if (
            a != b
            and checkpoint == other_checkpoint
            and abs(time - other_time).total_seconds() <= max_seconds
        ):
            co_occurrences[a, b].append((checkpoint, min(time, other_time)))
    expected = []
    for pair, events in co_occurrences.items():
        checkpoints, times = zip(*events)
        if len(set(checkpoints)) >= min_checkpoints:
            expected.append(
                (*pair, len(set(checkpoints)), len(events), min(times), max(times))
            )
    passages = make_dataframe(
        spark, "passages", [make_passage(*row) for row in sightings]
    )
    actual = collect_rows(
        companions.companion_vehicles(passages, max_seconds, min_checkpoints)
    )
    assert expected and sorted(actual) == sorted(expected)


def test_convoy_groups_does_not_shuffle_incidental_co_occurrences(spark):
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: companions.convoy_groups(rush_hour(spark))
    )
    assert actual == [
        ("P000", "P000", 3, 1),
        ("P001", "P000", 3, 2),
        ("P002", "P000", 3, 1),
    ]
    assert shuffle_bytes < 500_000


def test_convoy_groups_shuffles_each_sighting_once(spark):
    # Synthetic plates pass 20 checkpoints one minute apart, except that the second is 3 seconds behind the first.
    rows = [
        make_passage(
            f"P{plate:03d}",
            f"{stop:04d}",
            START + timedelta(seconds=997 * stop + max(60 * plate - 57, 0)),
        )
        for plate in range(1500)
        for stop in range(20)
    ]
    passages = make_dataframe(spark, "passages", rows)
    by_plate = passages.select("car", "monitor_id", "action_time").repartition(
        meetings.MIN_BLOCKS, "car"
    )
    _, single_shuffle_bytes = measure_shuffle_bytes(spark, lambda: by_plate)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: companions.convoy_groups(passages)
    )
    assert actual == [("P000", "P000", 2, 1), ("P001", "P000", 2, 1)]
    assert shuffle_bytes < 1.5 * single_shuffle_bytes


@pytest.mark.parametrize("repeats", [3, 200])
def test_sightings_are_deduplicated_and_block_size_stays_bounded(
    spark, monkeypatch, repeats
):
    original_pack_block = meetings._pack_block

    def pack_block_with_size_check(sightings):
        assert sightings.num_rows <= 30
        return original_pack_block(sightings)

    monkeypatch.setattr(meetings, "PLATE_ROWS", 20)
    monkeypatch.setattr(meetings, "_pack_block", pack_block_with_size_check)
    # Two synthetic plates with duplicate camera records for every passage.
    cars = ["A", "B"] * 3 + ["B"] * (repeats - 3)
    rows = [
        make_passage(car, f"000{stop}", START + timedelta(minutes=stop))
        for car in cars
        for stop in range(5)
    ]
    actual = collect_rows(
        companions.companion_vehicles(make_dataframe(spark, "passages", rows))
    )
    assert actual == [("A", "B", 5, 5, START, START + timedelta(minutes=4))]


def test_build_blocks_runs_one_task_per_block(spark):
    sightings = spark.range(600, numPartitions=2).selectExpr(
        "string(id) AS car", "'1' AS monitor_id", "id AS second"
    )
    plate_counts = sightings.groupBy("car").count()
    row_count = 30 * meetings.BLOCK_ROWS
    blocks, task_counts = measure_task_counts(
        spark,
        lambda: meetings._build_blocks(sightings, plate_counts, row_count).select(
            "block"
        ),
    )
    assert len(blocks) == task_counts[0] == 30


def commutes():
    """Return 2,000 synthetic passages: 200 plates pass five checkpoints on each of two days."""
    return [
        make_passage(
            f"P{plate:03d}",
            f"000{stop}",
            START + timedelta(days=day, seconds=plate + stop * (40 + plate % 30)),
        )
        for plate in range(200)
        for day in range(2)
        for stop in range(1, 6)
    ]


@pytest.fixture
def divided_stages(spark, configure):
    """Return a function that counts the stages of an analysis that scale to 40 or more tasks at 50 rows per task."""

    def count_scaled_stages(analysis):
        passages = make_dataframe(spark, "passages", commutes()).coalesce(2)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        expected, _ = measure_task_counts(spark, lambda: analysis(passages))
        configure("spark.waypost.rowsPerTask", "50")
        actual, task_counts = measure_task_counts(spark, lambda: analysis(passages))
        assert expected and actual == expected
        return sum(task_count >= 40 for task_count in task_counts)

    return count_scaled_stages


def test_repaired_tracks_task_count_scales_with_rows(divided_stages):
    assert divided_stages(plates.repaired_tracks) >= 2


def test_large_table_with_enough_buckets_is_not_shuffled(
    spark, configure, tmp_path, capsys
):
    writer = (
        make_dataframe(spark, "passages", commutes())
        .coalesce(1)
        .write.bucketBy(20, "car")
    )
    writer.saveAsTable("finely_bucketed_passages", path=str(tmp_path / "bucketed"))
    for rows_per_task, expected_shuffles in (("100", 0), ("50", 1)):
        configure("spark.waypost.rowsPerTask", rows_per_task)
        tracks.vehicle_trips(spark.table("finely_bucketed_passages")).explain()
        assert capsys.readouterr().out.count("Exchange") == expected_shuffles


def test_travel_time_prediction_task_count_scales_with_rows(divided_stages):
    def predict_rounded(passages):
        moves = predict_travel_times(passages, START.date() + timedelta(days=1))
        return moves.withColumn(
            "predicted_seconds", moves["predicted_seconds"].cast("decimal(12, 6)")
        )

    assert divided_stages(predict_rounded) >= 1


def test_section_speeding_task_count_scales_with_rows(spark, divided_stages):
    links = make_dataframe(spark, "road_links", [("0001", "0002", 1000, 60)])
    assert divided_stages(lambda passages: roads.section_speeding(passages, links)) >= 1


def test_similar_vehicles_does_not_shuffle_lsh_false_positives(spark):
    # Synthetic plates share 20 of 32 stops. Twenty similar plates have wider sketches and are exactly at the threshold.
    stops = {
        f"P{plate:03d}": [*range(20), *range(500 + 12 * plate, 512 + 12 * plate)]
        for plate in range(2000)
    }
    stops |= {
        f"T{n:03d}": [*stops[f"P{n:03d}"][2:], *range(20 + 18 * n, 38 + 18 * n)]
        for n in range(20)
    }
    rows = [
        make_passage(car, f"{stop:04d}", START)
        for car, car_stops in stops.items()
        for stop in car_stops
    ]
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: similarity.similar_vehicles(make_dataframe(spark, "passages", rows)),
    )
    assert (
        set(actual) <= {(f"P{n:03d}", f"T{n:03d}", 0.6) for n in range(20)}
        and len(set(actual)) >= 18
    )
    assert shuffle_bytes < 10_000_000


def test_camera_read_quality_task_count_scales_with_rows(spark, divided_stages):
    registry = make_dataframe(spark, "cameras", [("0001", "10010")])
    assert (
        divided_stages(
            lambda passages: cameras.camera_read_quality(
                passages.union(passages), registry
            )
        )
        >= 1
    )


@pytest.mark.parametrize(("broadcast_limit", "stages"), [("1000000", 5), ("0", 6)])
def test_history_merge_task_count_scales_with_rows(
    spark, divided_stages, configure, tmp_path_factory, broadcast_limit, stages
):
    configure("spark.waypost.broadcastLimitBytes", broadcast_limit)
    feed_rows = [
        row._replace(road_id=None) if i % 2 else row for i, row in enumerate(commutes())
    ]
    messages = make_dataframe(
        spark,
        "passage_lines",
        [(i, START, row.line()) for i, row in enumerate(feed_rows)],
    )

    def merge_history(passages):
        history = PassageHistory(Folder(spark, str(tmp_path_factory.mktemp("history"))))
        history.start_from(passages)
        history.merge(messages)
        assert history.read().filter("origin = 'feed'").count() == 1000
        return history.read()

    assert divided_stages(merge_history) >= stages


def test_frequent_routes_task_count_scales_with_rows(divided_stages):
    assert divided_stages(routes.frequent_routes) >= 1
