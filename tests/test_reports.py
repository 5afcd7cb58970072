"""Tests for the daily reports, using twelve synthetic passages and hand-computed expected results."""

from datetime import datetime

import pytest

from tests.comparison import collect_rows
from tests.made_up import make_dataframe, make_passage, write_inputs
from waypost.analyses import (
    companions,
    flow,
    health,
    overlap,
    routes,
    samples,
    speed,
    sql_reports,
    tracks,
)
from waypost.analyses.rolling import SlidingWindow, rolling_speed
from waypost.plans.health import checkpoint_health_report, device_health_sql

PASSAGES = [
    tuple(line.split(","))
    for line in (
        "2024-03-01,0001,10001,京A1,2024-03-01 08:00:00,91,1,01",
        "2024-03-01,0002,20001,京A1,2024-03-01 08:05:00,90,2,01",
        "2024-03-01,0002,20001,京A1,2024-03-01 08:09:00,61,2,01",
        "2024-03-01,0005,50001,京A1,2024-03-01 09:00:00,60,5,02",
        "2024-03-01,0003,30001,B2,2024-03-01 09:10:00,9,3,01",
        "2024-03-01,0001,10002,B2,2024-03-01 08:01:00,120,1,01",
        "2024-03-01,0002,20001,B2,2024-03-01 08:06:00,100,2,01",
        "2024-03-01,0004,40001,C_3,2024-03-01 09:30:00,95,4,01",
        "2024-03-01,0001,10001,C_3,2024-03-01 09:30:00,120,1,01",
        "2024-03-02,0005,50001,C_3,2024-03-02 08:15:00,30,5,02",
        "2024-03-02,0001,10001,D4,2024-03-02 23:59:59,45,1,01",
        "2024-03-02,0005,59999,E5,2024-03-02 08:20:00,70,5,02",
    )
]
CAMERA_IDS = {
    "0001": ["10001", "10002"],
    "0002": ["20001", "2000", "20003"],
    "0003": ["30001"],
    "0004": ["40001"],
    "0005": ["50001"],
    "0009": ["90001", "90002"],
}
CAMERAS = [
    (checkpoint, camera)
    for checkpoint, cameras in CAMERA_IDS.items()
    for camera in cameras
]
FAULTS = "0002:2000,20003~~~0009:90001,90002"


@pytest.fixture
def passages(spark):
    return make_dataframe(spark, "passages", PASSAGES)


def test_health_reports_are_printed(spark, tmp_path, capsys):
    input_dir = write_inputs(tmp_path, passages=PASSAGES, cameras=CAMERAS * 2)
    assert collect_rows(checkpoint_health_report(spark, input_dir)) == [
        (1, 4, 6, 2, 4, FAULTS)
    ]
    assert collect_rows(device_health_sql(spark, input_dir)) == [(4, 2, 6, 4, FAULTS)]
    assert capsys.readouterr().out.count(FAULTS) == 2


def test_health_without_faults_and_without_traffic(spark, passages):
    assert collect_rows(
        health.health_report(passages, make_dataframe(spark, "cameras", CAMERAS[:2]))
    ) == [(1, 2, 0, 0, "")]
    assert collect_rows(
        health.health_report(
            passages.limit(0), make_dataframe(spark, "cameras", CAMERAS)
        )
    )[0][:4] == (0, 0, 6, 10)


def test_flow_ranking_breaks_ties_by_lowest_checkpoint_id(passages):
    expected = [
        ("0001", 4, 1),
        ("0002", 3, 2),
        ("0003", 1, 4),
        ("0004", 1, 5),
        ("0005", 3, 3),
    ]
    assert sorted(collect_rows(flow.flow_ranking(passages))) == expected
    busiest_df = flow.busiest_checkpoint_passages(passages, checkpoints=2)
    assert sorted(collect_rows(busiest_df)) == sorted(
        row for row in PASSAGES if row[1] in ("0001", "0002")
    )


def test_top_roads_include_ties(passages):
    expected = [
        ("01", "1", 4, 1),
        ("01", "2", 3, 2),
        ("01", "3", 1, 3),
        ("01", "4", 1, 3),
        ("02", "5", 3, 1),
    ]
    assert sorted(collect_rows(sql_reports.top_roads_per_area(passages))) == expected


def test_speed_bands_and_fastest_passages(passages):
    expected = [
        ("0001", 3, 0, 1),
        ("0002", 1, 2, 0),
        ("0003", 0, 0, 1),
        ("0004", 1, 0, 0),
        ("0005", 0, 1, 2),
    ]
    assert sorted(collect_rows(speed.speed_bands(passages))) == expected
    fastest_df = speed.fastest_passages(
        passages, checkpoints=2, per_checkpoint=1
    ).select("monitor_id", "car", "speed")
    assert sorted(collect_rows(fastest_df)) == [
        ("0001", "C_3", 120),
        ("0002", "B2", 100),
    ]


def test_common_vehicles_between_any_two_locations(passages):
    assert sorted(collect_rows(overlap.common_vehicles(passages, "02", "01"))) == [
        ("C_3",),
        ("京A1",),
    ]
    assert collect_rows(overlap.common_vehicle_visits(passages, "0003", "0001")) == [
        ("B2", 1, 1, 4140)
    ]


def test_tracks_and_transitions(passages):
    assert dict(collect_rows(tracks.vehicle_tracks(passages))) == {
        "京A1": "0001-->0002-->0002-->0005",
        "B2": "0001-->0002-->0003",
        "C_3": "0001-->0004-->0005",
        "D4": "0001",
        "E5": "0005",
    }
    assert collect_rows(routes.checkpoint_transitions(passages)) == [
        ("0001", "0002", 2, 2 / 3),
        ("0001", "0004", 1, 1 / 3),
        ("0002", "0002", 1, 1 / 3),
        ("0002", "0003", 1, 1 / 3),
        ("0002", "0005", 1, 1 / 3),
        ("0004", "0005", 1, 1.0),
    ]


@pytest.mark.parametrize(
    ("route", "reached"),
    [
        (["0001"], [4]),
        (["0001", "0005"], [4, 0]),
        (["0001", "0002", "0005", "0001"], [4, 2, 1, 0]),
    ],
)
def test_funnel_supports_arbitrary_routes(passages, route, reached):
    assert [
        row[2] for row in sorted(collect_rows(routes.route_funnel(passages, route)))
    ] == reached


def test_quotas_round_down(passages):
    assert sorted(collect_rows(samples.hourly_quotas(passages, size=6))) == [
        (8, 7, 3),
        (9, 4, 2),
        (23, 1, 0),
    ]


def test_sliding_window_end_is_exclusive(spark):
    speeds = {
        "08:00:00": 30,
        "08:00:03": 35,
        "08:05:00": 100,
        "08:09:58": 41,
        "08:10:00": 10,
    }
    rows = [
        make_passage("A", "0001", f"2024-03-01 {time}", value)
        for time, value in speeds.items()
    ]
    stats_by_end = {
        row[2]: row[3:]
        for row in collect_rows(rolling_speed(make_dataframe(spark, "passages", rows)))
    }
    window_ends = [
        datetime(2024, 3, 1, 8, minute, second)
        for minute, second in ((0, 5), (10, 0), (10, 5))
    ]
    assert [stats_by_end[end] for end in window_ends] == [(2, 32), (4, 51), (3, 50)]
    assert sum(count for count, _ in stats_by_end.values()) == 120 * len(speeds)
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(length=600, slide=7)


def test_companion_counts_include_meetings_at_high_traffic_checkpoints(spark):
    def make_pair_passages(car, other_car, checkpoints):
        return [
            make_passage(
                plate, f"000{checkpoint}", f"2024-03-01 08:0{checkpoint}:0{second}"
            )
            for checkpoint in checkpoints
            for plate, second in ((car, 2), (other_car, 7))
        ]

    background_rows = [
        row
        for i in range(15)
        for row in make_pair_passages(f"x{i}", f"y{i}", (1, 2, 3))
    ]
    rows = (
        background_rows
        + make_pair_passages("A", "B", (1, 2, 3, 4, 5))
        + make_pair_passages("C", "D", (1, 2, 6, 7))
    )
    first = datetime(2024, 3, 1, 8, 1, 2)
    last = datetime(2024, 3, 1, 8, 5, 2)
    assert collect_rows(
        companions.companion_vehicles(make_dataframe(spark, "passages", rows))
    ) == [("A", "B", 5, 5, first, last)]
