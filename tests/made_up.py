"""Input tables for tests. All plates, passages and corrupted lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.sources.inputs import INPUT_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

CLONED_PLATE = "dummy-c"
# Ring road checkpoints, mapped to (road_id, area_id).
RING_CHECKPOINTS = {
    "0001": ("1", "01"),
    "0002": ("1", "01"),
    "0003": ("2", "03"),
    "0004": ("3", "02"),
    "0005": ("3", "02"),
    "0006": ("4", "02"),
    "0007": ("2", "01"),
    "0008": ("5", "03"),
}
# Seconds between passages, covering the boundary values of every analysis threshold.
GAP_SECONDS = (
    0,
    1,
    5,
    6,
    20,
    21,
    60,
    90,
    120,
    150,
    300,
    599,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
)
# A full-width letter sorts before an emoji by code point, but after it in UTF-16.
EDGE_CASE_PLATES = (
    "岚A_1",
    '岚"B2',
    "ｃ123",
    "😀123",
    "abc",
    "abc ",
    "a'b\\c",
    "x" * 40,
)
DIRTY_VALUES = {
    "date": (
        None,
        "",
        "20210203",
        "0000-00-00",
        "0000-01-01",
        "2021-02-30",
        "2021-2-3",
        "2021-02-03\n",
    ),
    "monitor_id": (None, "", "3", "0003 ", "00030"),
    "camera_id": (None, "", "99999", "1", "10010"),
    "car": (None, "", *EDGE_CASE_PLATES),
    "action_time": (
        None,
        "",
        "2021-02-03 08:00",
        "2021/02/03 08:00:00",
        "2021-02-03T08:00:00",
        "2021-02-30 08:00:00",
        "2021-02-03 24:00:00",
        "2021-02-03 23:59:60",
        "2021-02-03 08:00:00\n",
        "2000-01-01 00:00:00",
        "1969-12-31 23:59:58",
        "2021-03-14 02:30:00",
    ),
    "speed": (
        None,
        "",
        "ERR",
        "72.5",
        " 72",
        "72\n",
        "７２",
        "9" * 22,
        "1000000000",
        "999999999",
        "0072",
        "+72",
        "-35",
    ),
    "road_id": (None, "", "01"),
    "area_id": (None, "", "1"),
}


class Passage(NamedTuple):
    date: str | None
    monitor_id: str | None
    camera_id: str | None
    car: str | None
    action_time: str | None
    speed: str | None
    road_id: str | None
    area_id: str | None

    def line(self) -> str:
        return "\t".join(field or "" for field in self)


def make_passage(
    car: str | None,
    monitor_id: str,
    event_time: datetime | str,
    speed: int | str = 50,
    camera: int = 0,
) -> Passage:
    road_id, area_id = RING_CHECKPOINTS.get(monitor_id, ("9", "09"))
    camera_id = f"{monitor_id[-1]}001{camera}"
    return Passage(
        str(event_time)[:10],
        monitor_id,
        camera_id,
        car,
        str(event_time),
        str(speed),
        road_id,
        area_id,
    )


def _rows_to_arrow(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with the named input's schema. Naive timestamps are treated as UTC."""
    return _rows_to_arrow(
        rows,
        pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in INPUT_COLUMNS[table_name].items()
            ]
        ),
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the named input's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Naive timestamps are treated as UTC."""
    return spark.createDataFrame(
        _rows_to_arrow(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _generate_trip(
    rng: random.Random, car: str, event_time: datetime, num_passages: int
) -> list[Passage]:
    checkpoints = list(RING_CHECKPOINTS)
    checkpoint_index = rng.randrange(len(checkpoints))
    trip = []
    for _ in range(num_passages):
        speed = rng.choice((5, 12, 45, 60, 61, 75, 90, 91, 130))
        trip.append(
            make_passage(
                car, checkpoints[checkpoint_index], event_time, speed, rng.randrange(2)
            )
        )
        checkpoint_index = (
            checkpoint_index + rng.choices((1, 0, 2, -3), (85, 10, 3, 2))[0]
        ) % len(checkpoints)
        event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
    return trip


def _generate_traffic(
    rng: random.Random, start: datetime, hours: int, num_trips: int
) -> list[Passage]:
    """Generate trips starting at or near hour boundaries, with some convoys. About a third use the cloned plate."""
    rows = []
    for _ in range(num_trips):
        car = CLONED_PLATE if rng.random() < 1 / 3 else f"岚A{rng.randrange(40):03d}"
        departure = start + timedelta(
            hours=rng.randrange(hours), seconds=rng.choice((-1800, -5, -1, 0, 1))
        )
        trip = _generate_trip(rng, car, departure, rng.randrange(1, 12))
        rows += trip
        if rng.random() < 0.1:
            follower, lag = f"渚F{rng.randrange(8)}", timedelta(
                seconds=rng.choice((0, 5, -5, 6))
            )
            rows += [
                make_passage(
                    follower,
                    row.monitor_id,
                    datetime.fromisoformat(row.action_time) + lag,
                )
                for row in trip
            ]
    return rows


def _corrupt_passage(rng: random.Random, row: Passage) -> Passage:
    if rng.random() < 0.02:
        return row._replace(car=row.car[:-1] + chr(0x1F600 + rng.randrange(30)))
    if rng.random() < 0.2:
        column = rng.choice(list(DIRTY_VALUES))
        return row._replace(**{column: rng.choice(DIRTY_VALUES[column])})
    return row


def _generate_passages(rng: random.Random, shared_rows: list[Passage]) -> list[Passage]:
    clean_rows = _generate_traffic(rng, datetime(2021, 1, 30), 14 * 24, 350)
    clean_rows = [row for row in clean_rows if row.date != "2021-02-05"]
    rush_hour = datetime(2021, 2, 8, 7, 59)
    clean_rows += [
        make_passage(
            f"芷R{car:02d}", "0003", rush_hour + timedelta(seconds=7 * car), 20
        )
        for car in range(70)
    ]
    clean_rows += [
        make_passage("岚A001", "0003", rush_hour - timedelta(hours=hours), camera=2)
        for hours in (30, 6, 0, -6)
    ]
    long_plate = "L" * 50
    clean_rows += [
        make_passage(long_plate, "0001", rush_hour + timedelta(seconds=600 * step))
        for step in range(5)
    ]
    clean_rows += [
        make_passage(plate, "0002", rush_hour - timedelta(seconds=600))
        for plate in ("M" + "L" * 49, "MM" + "L" * 48)
    ]
    rows = [
        _corrupt_passage(rng, row) for row in clean_rows + rng.sample(clean_rows, 150)
    ]
    rows += [
        clean_rows[0]._replace(**{column: value})
        for column, values in DIRTY_VALUES.items()
        for value in values
    ]
    rows += [row._replace(date="2021-02-12") for row in rng.sample(clean_rows, 40)]
    rows += shared_rows + [clean_rows[1]] * 60
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, clean_rows: list[Passage]) -> list[tuple]:
    delays = (0, 0.25, 2, 2, 2, 3, 5, 30, 59.999, 60, 60.001, -60, -60.001, 4000)
    messages = []
    for row in clean_rows + rng.sample(clean_rows, 120):
        arrival_time = datetime.fromisoformat(row.action_time) + timedelta(
            seconds=rng.choice(delays)
        )
        messages.append((arrival_time, _corrupt_passage(rng, row).line()))
    messages += [
        (timestamp + timedelta(hours=9), line)
        for timestamp, line in rng.sample(messages, 30)
    ]
    valid_line = clean_rows[0].line()
    corrupted_lines = (
        valid_line[:30],
        valid_line + "\t",
        valid_line + valid_line,
        valid_line.replace("\t", ","),
        valid_line + "\r",
    )
    malformed_lines = (None, "", "keep-alive", *corrupted_lines, "\t" * 7)
    messages += [(rng.choice(messages)[0], line) for line in malformed_lines]
    messages += [
        (messages[0][0], clean_rows[0]._replace(speed=speed).line())
        for speed in ("72", "072")
    ]
    # These final messages are recent enough to still be in streaming state when the feed stops.
    end_time = max(timestamp for timestamp, _ in messages).replace(
        microsecond=0
    ) + timedelta(minutes=40)
    for offset, checkpoint in (
        (-1700, "0001"),
        (-200, "0002"),
        (-30, "0003"),
        (0, "0004"),
    ):
        timestamp = end_time + timedelta(seconds=offset)
        messages.append(
            (
                timestamp,
                make_passage("岚A001", checkpoint, timestamp, 3)
                ._replace(date="2021-02-13")
                .line(),
            )
        )
    message_ids = rng.sample(range(10 * len(messages)), len(messages))
    return [
        (message_id, timestamp, line)
        for message_id, (timestamp, line) in zip(message_ids, messages)
    ]


def _generate_tasks() -> list[tuple]:
    def make_payload(**overrides: object) -> str:
        defaults = {
            "startDate": ["2021-01-31"],
            "endDate": ["2021-02-11"],
            "topNum": ["2"],
            "areaName": ["岚汀区"],
        }
        return json.dumps(defaults | overrides)

    payloads = [
        make_payload(),
        make_payload(
            startDate="2021-02-03", endDate="2021-02-03", topNum=12, areaName="Docks"
        ),
        make_payload(
            startDate=["0001-01-01"], endDate=["9999-12-31"], topNum=["1", "9"]
        ),
        make_payload(startDate=["2021-02-12"]),
        make_payload(endDate=["2021-02-30"]),
        *(
            make_payload(topNum=value)
            for value in (
                "0",
                "all",
                [],
                [[3]],
                2.0,
                -1,
                "007",
                "1234567890",
                True,
                None,
            )
        ),
        *(
            make_payload(areaName=value)
            for value in ("", " Docks", 7, {"name": "Docks"}, "docks")
        ),
        make_payload()[:-10],
        make_payload() + " x",
        make_payload().lower(),
        f"[{make_payload()}]",
        "12",
        "",
        None,
    ]
    return list(enumerate(payloads, 1))


def _generate_road_links() -> list[tuple]:
    """Generate one-way ring links (omitting the closing link), a few reverse links and dirty records."""
    checkpoints = list(RING_CHECKPOINTS)
    links = [
        (start, end, 1000 + 100 * index, 50)
        for index, (start, end) in enumerate(zip(checkpoints, checkpoints[1:]))
    ]
    links += [
        links[0],
        ("0002", "0003", 1000, 30),
        ("0003", "0004", 9000, 60),
        ("0004", "0001", 700, None),
    ]
    links += [
        ("0005", "0007", None, 50),
        ("0006", "0005", 0, 50),
        ("0007", "0004", 2500, 0),
        ("0002", "0002", 5, 50),
    ]
    return links + [
        ("0003", "0001", -5, 50),
        ("", "0001", 9, 50),
        ("0001", None, 9, 50),
        ("0008", "0009 ", 900, 50),
    ]


def generate_edge_case_inputs(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the input tables for a small city. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    stream_passages = _generate_traffic(rng, datetime(2021, 2, 12, 20), 30, 130)
    cameras = [
        (checkpoint, f"{checkpoint[-1]}001{camera}")
        for checkpoint in list(RING_CHECKPOINTS)[:-1]
        for camera in range(2)
    ]
    cameras += [
        ("0003", "30012"),
        ("0002", "2001"),
        ("0002", "10011"),
        ("0009", "90010"),
        ("0009", "90011"),
    ]
    cameras += [
        cameras[0],
        ("0001", ""),
        (None, "10010"),
        ("", None),
        ("0002 ", "20010"),
        ("00020", "5"),
    ]
    areas = [
        ("01", "岚汀区"),
        ("01", "岚汀区"),
        ("03", "岚汀区"),
        ("", "岚汀区"),
        ("02", "Docks"),
        (None, "Docks"),
        ("04", None),
    ]
    return {
        "passages": _generate_passages(rng, stream_passages[:80]),
        "passage_lines": _generate_messages(rng, stream_passages),
        "cameras": cameras,
        "analysis_tasks": _generate_tasks(),
        "areas": areas,
        "road_links": _generate_road_links(),
    }
