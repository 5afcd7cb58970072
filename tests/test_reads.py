"""Tests that multi-step jobs reuse intermediate results instead of rescanning their input tables."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.comparison import collect_rows
from tests.costs import measure_rows_read
from tests.made_up import make_passage, write_inputs
from waypost.analyses import flow, health, routes, speed, tracks
from waypost.operators import meetings
from waypost.operators.skew import estimate_hot_keys_and_row_count
from waypost.plans import investigations, loads, tasks
from waypost.sources.inputs import read_cameras, read_passages
from waypost.sources.results import print_all
from waypost.sources.workspace import materialize_both

START = datetime(2021, 2, 10, 8)


def make_traffic(days=(0, 1)):
    """Generate 2,000 passages per day: 100 plates, one minute apart, each looping through five checkpoints four times."""
    return [
        make_passage(
            f"P{plate:03d}",
            f"000{stop % 5}",
            START + timedelta(days=day, minutes=plate, seconds=10 * stop),
        )
        for plate in range(100)
        for day in days
        for stop in range(20)
    ]


def has_same_rows(actual, expected):
    return actual.dtypes == expected.dtypes and Counter(
        collect_rows(actual)
    ) == Counter(collect_rows(expected))


@pytest.mark.parametrize(("dummy_rows", "scans"), [(0, 8), (1000, 9)])
def test_task_analyses_share_scans(spark, tmp_path, capsys, dummy_rows, scans):
    rows = make_traffic() + [
        make_passage("dummy", f"000{n % 5}", START + timedelta(minutes=n))
        for n in range(dummy_rows)
    ]
    task = (1, '{"startDate": "2021-02-10", "endDate": "2021-02-11", "topNum": "1"}')
    input_dir = write_inputs(tmp_path, passages=rows, analysis_tasks=[task])
    totals, rows_read = measure_rows_read(
        spark,
        lambda: tasks.task_analysis_run(spark, input_dir, output=str(tmp_path / "out")),
    )
    stdout = capsys.readouterr().out
    print_all(routes.checkpoint_transitions(read_passages(spark, input_dir)))
    assert stdout.endswith(capsys.readouterr().out)
    assert (
        totals["car_track", "P000", 40]
        == totals["topn_monitor_car_count", "0000", len(rows) // 5]
        == 1
    )
    assert rows_read < (scans + 1) * len(rows)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_health_flow_and_speed_bands_match_on_preaggregated_input(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    passages = read_passages(spark, input_dir)
    cameras = read_cameras(spark, input_dir)
    totals = flow.camera_totals(passages)
    assert has_same_rows(
        health.checkpoint_status(totals, cameras),
        health.checkpoint_status(passages, cameras),
    )
    assert has_same_rows(
        flow.checkpoint_flow(totals, totalled=True), flow.checkpoint_flow(passages)
    )
    assert has_same_rows(
        speed.speed_bands(totals, totalled=True), speed.speed_bands(passages)
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_jointly_materialized_tracks_and_transitions_match_separate_runs(
    spark, request, tables
):
    passages = read_passages(spark, request.getfixturevalue(tables))
    stats = estimate_hot_keys_and_row_count(passages, "car")
    tracks_df, transitions_df = materialize_both(
        tracks.tracks_with_counts(passages, stats),
        routes.transition_counts(passages, stats),
    )
    assert has_same_rows(tracks_df.drop("copies"), tracks.vehicle_tracks(passages))
    assert has_same_rows(transitions_df, routes.transition_counts(passages))


def write_merge_inputs(folder, history, feed_rows):
    lines = [
        (message_id, START, row.line()) for message_id, row in enumerate(feed_rows)
    ]
    return write_inputs(folder, passages=history, passage_lines=lines)


def test_skewed_history_is_written_to_balanced_files_in_two_scans(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.waypost.rowsPerTask", "500")
    history = (
        make_traffic([0])[:300]
        + make_traffic([1])
        + [row._replace(date="no date") for row in make_traffic([2])[:700]]
    )
    input_dir = write_merge_inputs(tmp_path, history, [])
    merged, rows_read = measure_rows_read(
        spark,
        lambda: loads.passage_history_merge(spark, input_dir, output=str(tmp_path)),
    )
    assert merged == Counter((*row, "history") for row in history)
    assert rows_read - merged.total() == 2 * len(history)
    file_counts_df = (
        spark.read.parquet(str(tmp_path / "passage_history"))
        .groupBy("_metadata.file_path")
        .count()
    )
    rows_per_file = [row_count for _, row_count in collect_rows(file_counts_df)]
    assert len(rows_per_file) <= 8 and max(rows_per_file) < 600


def test_merge_skips_history_comparison_for_new_days(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.waypost.rowsPerTask", "500")
    history = make_traffic([0])[:10]
    new_rows = make_traffic([1])
    input_dir = write_merge_inputs(tmp_path, history, history + new_rows)
    merged, rows_read = measure_rows_read(
        spark,
        lambda: loads.passage_history_merge(spark, input_dir, output=str(tmp_path)),
    )
    assert merged == Counter(
        [(*row, "history") for row in history] + [(*row, "feed") for row in new_rows]
    )
    assert rows_read - merged.total() < 6 * len(new_rows)


def test_merge_by_date_range_preserves_nulls_duplicates_and_edge_case_dates(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.waypost.rowsPerTask", "4")
    # Synthetic rows with a null plate. The October 1582 dates do not exist in the hybrid Julian-Gregorian calendar.
    base_row = make_passage(None, "0001", START)
    existing_rows = [
        base_row._replace(date=day)
        for day in ("0001-01-01", "1582-10-10", "2021-02-10", "9999-12-31")
    ]
    history = (
        existing_rows
        + existing_rows
        + [base_row._replace(date=day) for day in (None, "2021-2-10", "0000-00-00")]
    )
    new_rows = [row._replace(speed="050") for row in existing_rows] + [
        base_row._replace(date="1582-10-11")
    ]
    input_dir = write_merge_inputs(tmp_path, history, history + new_rows + new_rows)
    merged = Counter(
        collect_rows(
            loads.passage_history_merge(spark, input_dir, output=str(tmp_path))
        )
    )
    assert merged == Counter(
        [(*row, "history") for row in history] + [(*row, "feed") for row in new_rows]
    )


def make_companion_passages():
    """Generate passages for two plates that pass five checkpoints together, with every row duplicated."""
    return [
        make_passage(car, f"001{stop}", START + timedelta(minutes=stop))
        for car in "ABAB"
        for stop in range(5)
    ]


def test_companions_are_found_in_two_scans(spark, tmp_path):
    rows = make_traffic() + make_companion_passages()
    input_dir = write_inputs(tmp_path, passages=rows)
    actual, rows_read = measure_rows_read(
        spark, lambda: investigations.companion_vehicles(spark, input_dir)
    )
    assert actual == Counter([("A", "B", 5, 5, START, START + timedelta(minutes=4))])
    assert rows_read < 2.5 * len(rows)


def test_missing_plates_are_counted_but_not_split_as_hot_keys(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(meetings, "PLATE_ROWS", 20)
    rows = make_companion_passages() + [
        row._replace(car=car)
        for row in make_companion_passages() * 5
        for car in (None, "")
    ]
    input_dir = write_inputs(tmp_path, passages=rows)
    actual, rows_read = measure_rows_read(
        spark, lambda: investigations.companion_vehicles(spark, input_dir)
    )
    assert actual == Counter([("A", "B", 5, 5, START, START + timedelta(minutes=4))])
    assert rows_read < 3 * len(rows)
    plate_counts_df = (
        read_passages(spark, input_dir)
        .selectExpr("nullif(car, '') AS car")
        .groupBy("car")
        .count()
    )
    assert collect_rows(meetings._find_hot_plates(plate_counts_df)) == [
        (None, None, len(rows))
    ]
