"""Tests for streaming jobs: failures, restarts, micro-batch boundary edge cases and intermediate output."""

import inspect
import time
from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, duckdb_table, collect_rows
from tests.faults import crash_after_each_move
from tests.made_up import (
    make_arrow_table,
    make_dataframe,
    make_passage,
    table,
    write_inputs,
)
from waypost.session import STREAM_SETTINGS
from waypost.sources.folders import Folder
from waypost.sources.inputs import INPUT_COLUMNS, read_input
from waypost.sources.streams import (
    read_folder_stream,
    read_kafka_stream,
    parse_kafka_records,
)
from waypost.statements import get_job_sql
from waypost.streaming import (
    flow,
    health,
    landing,
    occupancy,
    settling,
    speed,
    vehicles,
)

NOON = datetime(2021, 2, 13, 12)

# Each entry is (job class, function with the reference SQL, minimum number of tables written per batch).
JOBS = [
    (speed.RollingSpeedByArrival, speed.rolling_speed_stream, 2),
    (speed.RollingSpeedByCameraTime, speed.rolling_speed_event_time_stream, 3),
    (speed.SlowdownAlerts, speed.slowdown_alert_stream, 1),
    (landing.PassageLanding, landing.passage_landing_stream, 2),
    (health.CameraLiveness, health.camera_liveness_stream, 1),
    (health.CheckpointSilence, health.checkpoint_silence_stream, 2),
    (flow.TopCheckpoints, flow.top_checkpoints_stream, 1),
    (vehicles.VehiclePositions, vehicles.vehicle_position_stream, 1),
    (vehicles.VehicleTrips, vehicles.vehicle_trips_stream, 2),
    (vehicles.CheckpointTransitions, vehicles.checkpoint_transitions_stream, 2),
    (vehicles.CommonVehicles, vehicles.common_vehicles_stream, 2),
    (occupancy.AreaOccupancy, occupancy.area_occupancy_stream, 3),
]
# The landing job deduplicates by keeping the first record received, so its result depends on delivery order.
ORDER_INDEPENDENT_JOBS = [
    job[:2] for job in JOBS if job[0] is not landing.PassageLanding
]


@pytest.fixture
def output(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return Folder(spark, tmp_path / "output")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes messages to the input folder and runs a job until all available data is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_available(job, messages=()):
        if messages:
            pq.write_table(
                make_arrow_table("passage_lines", messages),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.start(
            read_folder_stream(spark, str(input_dir)), interval=None
        ).awaitTermination()
        return job

    return process_available


def make_message(offset_seconds, checkpoint, car="A", speed=50, delay=0):
    """Build a message that arrives ``offset_seconds`` after noon and ``delay`` seconds after its event (camera) time."""
    arrival_time = NOON + timedelta(seconds=offset_seconds)
    return (
        offset_seconds,
        arrival_time,
        make_passage(
            car, checkpoint, arrival_time - timedelta(seconds=delay), speed
        ).line(),
    )


def build_job_arguments(job_class, spark, input_dir):
    parameters = inspect.signature(job_class).parameters
    arguments = {
        name: read_input(spark, input_dir, name)
        for name in parameters
        if name in INPUT_COLUMNS
    }
    return arguments | ({"day": date(2021, 2, 13)} if "day" in parameters else {})


@pytest.mark.parametrize("kind", [speed.RollingSpeedByArrival, occupancy.AreaOccupancy])
def test_emits_results_for_every_location_while_source_is_idle(
    spark, output, tmp_path, capsys, kind
):
    locations = [f"place-{i}" for i in range(60)]
    lines = [
        make_passage(location, location, NOON)._replace(area_id=location).line()
        for location in locations
    ]
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table("passage_lines", [(1, NOON, line) for line in lines]),
        tmp_path / "feed" / "0.parquet",
    )
    query = kind(output).start(
        read_folder_stream(spark, str(tmp_path / "feed")), "5 seconds", echo=True
    )
    stdout_lines, deadline = [], time.time() + 120
    try:
        while (
            sum(line.startswith("place-") for line in stdout_lines) < 3 * len(locations)
            and time.time() < deadline
        ):
            query.awaitTermination(1)
            stdout_lines += capsys.readouterr().out.splitlines()
    finally:
        query.stop()
    assert all(
        len({line for line in stdout_lines if line.startswith(f"{location}\t")}) >= 3
        for location in locations
    )


def test_unscheduled_run_completes_interrupted_scheduled_batch(
    spark, output, monkeypatch
):
    job = speed.RollingSpeedByArrival(output)
    empty_df = make_dataframe(spark, "passage_lines", [])
    job.process(
        make_dataframe(spark, "passage_lines", [make_message(0, "0001")]),
        0,
        on_schedule=True,
    )
    monkeypatch.setattr(settling, "time", Mock(time=lambda: time.time() + 100))
    with crash_after_each_move(monkeypatch), pytest.raises(
        OSError, match="simulated crash"
    ):
        job.process(empty_df, 1, on_schedule=True)
    job.process(empty_df, 1, on_schedule=False)
    job.finish()
    assert job.result().count() == 120


@pytest.mark.parametrize("step", ["follow", "finish"])
def test_interrupted_replay_resumes(spark, awkward, output, monkeypatch, step):
    job = vehicles.vehicle_trips_stream
    original_method = getattr(vehicles.VehicleTrips, step)

    def write_and_crash(*args):
        original_method(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="simulated crash"
    ):
        patch.setattr(vehicles.VehicleTrips, step, write_and_crash)
        job(spark, awkward, output=output.path)
    assert_same_table(
        job(spark, awkward, output=output.path).toArrow(),
        duckdb_table(awkward, get_job_sql(job)),
    )


def test_closed_windows_are_stored_and_dropped_messages_are_counted(
    output, run, configure
):
    for name, value in STREAM_SETTINGS.items():
        configure(name, value)
    job = speed.RollingSpeedByCameraTime(output, window_seconds=10)
    invalid = [
        make_message(4, "0001", delay=61),
        make_message(5, "0001", delay=-61),
        (6, NOON + timedelta(seconds=6), "keep-alive"),
    ]
    run(
        job,
        [
            make_message(0, "0001", speed=30),
            make_message(3, "0001", speed=35),
            *invalid,
        ],
    )
    assert job.result().isEmpty()
    run(job, [make_message(200, "0002"), make_message(201, "0002", delay=900)])
    window_starts = [NOON - timedelta(seconds=5), NOON]
    expected = [
        ("0001", start, start + timedelta(seconds=10), 2, 32) for start in window_starts
    ]
    assert sorted(collect_rows(job.result())) == expected
    job.finish()
    assert job.result().count() == 4
    assert dict(collect_rows(job.left_out_counts())) == {
        "bad": 1,
        "late": 2,
        "early": 1,
    }
    with pytest.raises(FileExistsError, match="ended"):
        run(job)


def test_silence_alert_opens_and_closes(output, run):
    job = health.CheckpointSilence(output)
    alert_time = NOON + timedelta(minutes=30)
    run(job, [make_message(0, "0001"), (1, alert_time, "keep-alive")])
    assert job.result().isEmpty()
    run(job, [(2, alert_time + timedelta(milliseconds=1), "keep-alive")])
    assert collect_rows(job.result()) == [("0001", NOON, alert_time, None)]
    run(job, [make_message(3600, "0001")])
    assert collect_rows(job.result()) == [
        ("0001", NOON, alert_time, NOON + timedelta(hours=1))
    ]


def test_late_messages_shorten_split_and_retract_silence_alerts(output, run):
    on_time_batch = {
        "0001": [0, 40, 150],
        "0002": [0, 30, 60, 90, 120, 150],
        "0003": [100],
        "0004": [60, 150],
    }
    late_batch = {"0001": [20, 100], "0002": [10], "0003": [5, 125], "0004": [60, 70]}
    job = health.CheckpointSilence(output)
    for batch in (on_time_batch, late_batch):
        run(
            job,
            [
                make_message(60 * minute, checkpoint)
                for checkpoint, minutes in batch.items()
                for minute in minutes
            ],
        )
    expected_gaps = [
        ("0001", 40, 100),
        ("0001", 100, 150),
        ("0003", 5, 100),
        ("0004", 70, 150),
    ]
    assert sorted(collect_rows(job.result())) == [
        (
            checkpoint,
            *(NOON + timedelta(minutes=minute) for minute in (start, start + 30, end)),
        )
        for checkpoint, start, end in expected_gaps
    ]


def test_late_batch_does_not_mark_silent_camera_as_live(spark, output, run):
    registry = [
        make_passage("A", checkpoint, NOON)[1:3] for checkpoint in ("0001", "0002")
    ]
    job = health.CameraLiveness(output, make_dataframe(spark, "cameras", registry))
    run(
        job,
        [make_message(0, "0001"), (1, NOON + timedelta(seconds=3601), "keep-alive")],
    )
    run(job, [make_message(3590, "0002")])
    assert dict(collect_rows(job.result().select("monitor_id", "status"))) == {
        "0001": "silent",
        "0002": "live",
    }


def test_trip_is_sorted_by_event_time_and_stored_when_complete(output, run):
    job = vehicles.VehicleTrips(output)
    run(job, [make_message(0, "0002", delay=-60)])
    run(job, [make_message(0, "0001", delay=60), make_message(1860, "0003")])
    assert job.finished_trips.read().isEmpty()
    run(job, [make_message(3660, "0005", car="B"), make_message(4000, "0006", car="B")])
    expected_trip = (
        "A",
        NOON - timedelta(seconds=60),
        NOON + timedelta(seconds=1860),
        3,
        "0001-->0002-->0003",
    )
    assert collect_rows(job.finished_trips.read()) == [expected_trip]


def test_batch_joins_only_sightings_within_its_time_range(output, run):
    job = vehicles.CommonVehicles(output)
    run(
        job,
        [
            make_message(0, "0001"),
            make_message(1800, "0004"),
            make_message(1801, "0004"),
        ],
    )
    run(
        job,
        [make_message(90_000, "0001", car="B"), make_message(90_001, "0004", car="C")],
    )
    assert collect_rows(job.result()) == [
        ("A", NOON, NOON + timedelta(seconds=1800), 1800)
    ]
    epoch_seconds = int(NOON.replace(tzinfo=UTC).timestamp()) + 90_000
    sightings_df = job.sightings.between(epoch_seconds - 1800, epoch_seconds)
    assert collect_rows(sightings_df.select("car")) == [("B",)]
    assert all("day=2021-02-14" in file for file in sightings_df.inputFiles())


def test_rejects_existing_tables_without_streaming_checkpoint(output, run):
    job = vehicles.VehiclePositions(output)
    job.positions.folder.create()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        run(job)


def test_kafka_records_are_parsed_with_future_timestamps_capped(spark):
    future_time = datetime(2999, 1, 1)
    schema = "partition int, offset bigint, timestamp timestamp, timestampType int, value binary"
    rows = [
        (0, 5, NOON, 1, "岚A\t1".encode()),
        (1, 5, NOON, 0, None),
        (2, 0, future_time, 0, None),
    ]
    records = table(spark, rows, schema)
    *valid_rows, capped_row = sorted(collect_rows(parse_kafka_records(records)))
    assert (
        valid_rows == [(5, NOON, "岚A\t1"), (2**48 + 5, NOON, None)]
        and NOON < capped_row[1] < future_time
    )

    session = Mock()
    reader = session.readStream.format
    reader.return_value.options.return_value.load.return_value = records
    assert (
        read_kafka_stream(
            session, "broker:9092", "passages", {"startingOffsets": "earliest"}
        ).count()
        == 3
    )
    reader.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "passages",
        "startingOffsets": "earliest",
    }
    reader.return_value.options.assert_called_once_with(**expected_options)
