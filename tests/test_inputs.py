"""Tests for reading inputs from different data sources and for the CLI."""

import json
from collections import Counter
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, duckdb_table, collect_rows
from tests.made_up import (
    make_arrow_table,
    generate_edge_case_inputs,
    make_dataframe,
    make_passage,
    write_inputs,
)
from waypost import cli
from waypost.analyses.tasks import task_parameters
from waypost.catalog import JOBS, LIVE_JOBS
from waypost.plans import loads
from waypost.sources.database import Database
from waypost.sources.inputs import PASSAGE_COLUMNS, Inputs, read_passages, read_tasks
from waypost.statements import get_job_sql

TRIP = [
    make_passage("岚A1", "0001", "2021-02-01 08:00:00"),
    make_passage("岚A1", "0004", "2021-02-01 08:05:00"),
]


def test_columns_are_resolved_by_name(spark):
    reordered = make_dataframe(spark, "passages", TRIP).selectExpr(
        "1 AS extra", *reversed(PASSAGE_COLUMNS)
    )
    reordered.createOrReplaceTempView("reordered")
    reordered.drop("speed", "car").createOrReplaceTempView("incomplete")
    assert (
        collect_rows(
            read_passages(spark, Inputs(catalog_tables={"passages": "reordered"}))
        )
        == TRIP
    )
    with pytest.raises(ValueError, match="passages lacks these columns: car, speed"):
        read_passages(spark, Inputs(catalog_tables={"passages": "incomplete"}))


def test_jobs_return_same_results_on_typed_table(spark, awkward, tmp_path):
    loads.passages_typed_load(spark, awkward, output=str(tmp_path))
    typed_inputs = Inputs(awkward, paths={"passages": str(tmp_path / "typed_passages")})
    assert dict(read_passages(spark, typed_inputs).dtypes)["action_time"] == "timestamp"
    for name in (
        "checkpoint_transitions",
        "speed_band_ranking",
        "task_top_checkpoints",
        "daily_flow_upsert",
    ):
        assert_same_table(
            JOBS[name](spark, typed_inputs).toArrow(),
            duckdb_table(awkward, get_job_sql(JOBS[name])),
        )


def test_typed_timestamps_are_written_in_utc_or_rejected(spark, tmp_path):
    passage = make_passage("A", "0001", "2021-02-11 01:00:00")
    data_dir = write_inputs(
        tmp_path / "data", **(generate_edge_case_inputs() | {"passages": [passage]})
    )
    loads.passages_typed_load(spark, data_dir, output=str(tmp_path))
    typed_inputs = Inputs(
        data_dir, paths={"passages": str(tmp_path / "typed_passages")}
    )
    for job_name, table_name, column in [
        ("busiest_checkpoint_passages", "topn_monitor_detail_info", "action_time"),
        ("fastest_passages", "top10_speed_detail", "action_time"),
        ("task_passages_export", "exports/task-1", "action_time"),
        ("passage_location_repair", "repaired_passages", "action_time"),
        ("hourly_sample", "random_extract_car", "date_hour || ':00:00'"),
    ]:
        JOBS[job_name](spark, typed_inputs, output=str(tmp_path))
        assert collect_rows(
            spark.read.parquet(str(tmp_path / table_name)).selectExpr(column)
        ) == [(passage.action_time,)]
    with pytest.raises(ValueError, match="exact text"):
        loads.passage_history_merge(spark, typed_inputs)


def test_task_parameters_are_validated_independently_from_raw_text(spark):
    cases = {
        '{"topNum": -0, "areaName": -0}': (None, "-0"),
        f'{{"areaName": {"1234567890" * 4}12345}}': (None, "1234567890" * 4 + "12345"),
        '{"areaName": 1000000000000000000000.0, "topNum": [3, 4.5e-1]}': (3, None),
        '{"topNum": 5, "areaName": {"a": 1, "a": 2}}': (5, None),
        '{"startDate": {"a": 1, "a": 2}, "areaName": "7 \\" 8\\\\", "x": 1E+2, "topNum": 9}': (
            9,
            '7 " 8\\',
        ),
    }
    parsed = task_parameters(
        make_dataframe(spark, "analysis_tasks", list(enumerate(cases)))
    ).orderBy("task_id")
    assert collect_rows(parsed.select("top_num", "area_name")) == list(cases.values())


def test_task_json_is_parsed_strictly(spark):
    cases = {
        '{"topNum": ["12"]}': 12,
        ' {"topNum": 12}\n': 12,
        '{"topNum": "1\\u0032"}': 12,
        '{"topNum": 12, "topNum": 12}': 12,
        '{"topNum": 1e1}': None,
        '{"topNum": 012}': None,
        '{"topNum": 12,}': None,
        '{"topNum": 12, "x": NaN}': None,
        """{"topNum": 12, 'x': 1}""": None,
        '{"topNum": 12}]': None,
        '{"topNum": 12}}': None,
        '{"topNum": 12}, {"topNum": 12}': None,
        '{"inner": {"topNum": 12}}': None,
    }
    parsed = task_parameters(
        make_dataframe(spark, "analysis_tasks", list(enumerate(cases)))
    ).orderBy("task_id")
    assert [row.top_num for row in parsed.collect()] == list(cases.values())


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in [
        ["run"],
        ["follow"],
        *(["run", name] for name in JOBS),
        *(["follow", name] for name in LIVE_JOBS),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(["run", "route_conversion_funnel", "--route", "0007,0001"]).route == [
        "0007",
        "0001",
    ]
    follow_args = parse(
        [
            "follow",
            "rolling_speed",
            "--day",
            "2021-02-14",
            "--inbox",
            "in",
            "--output",
            "out",
        ]
    )
    assert follow_args.day == date(2021, 2, 14)


def test_run_command_writes_and_prints_results(spark, tmp_path, capsys):
    data_dir = write_inputs(tmp_path / "data", passages=TRIP)
    options = [
        "--task-id",
        "9",
        "--date-label",
        "monday",
        "--output",
        str(tmp_path),
        "--save",
        str(tmp_path / "saved"),
    ]
    cli.main(["run", "vehicle_tracks", "--data", data_dir, *options], spark)
    assert "0001-->0004" in capsys.readouterr().out
    stored = spark.read.parquet(str(tmp_path / "car_track")).drop("load")
    assert collect_rows(stored) == [(9, "monday", "岚A1", "0001-->0004")]
    assert collect_rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        (9, "岚A1", "0001-->0004")
    ]


def test_sql_command_resolves_inputs_by_name_and_alias(spark, tmp_path, capsys):
    path = f"passages={write_inputs(tmp_path, passages=TRIP)}/passages.parquet"
    query = "SELECT 1000 + count(*) FROM passages JOIN monitor_flow_action USING (car)"
    cli.main(["sql", query, "--path", path], spark)
    assert "1004" in capsys.readouterr().out


def test_follow_command_prints_each_batch(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("passage_lines", generate_edge_case_inputs()["passage_lines"]),
        inbox / "0.parquet",
    )
    cli.main(
        [
            "follow",
            "rolling_speed",
            "--inbox",
            str(inbox),
            "--output",
            str(tmp_path),
            "--once",
        ],
        spark,
    )
    assert "avg_speed" in capsys.readouterr().out
    assert not spark.read.parquet(str(tmp_path / "rolling_speed" / "windows")).isEmpty()


def test_reads_tasks_and_writes_results_over_jdbc(spark, awkward, tmp_path):
    """Use an in-memory Derby database embedded in the Spark JVM."""
    database = Database(f"jdbc:derby:memory:{uuid4().hex};create=true")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database.append(read_tasks(spark, awkward), "task")
    job = JOBS["task_parameters"]
    result = job(spark, Inputs(database_tables={"analysis_tasks": (database, "task")}))
    assert_same_table(result.toArrow(), duckdb_table(awkward, get_job_sql(job)))

    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": database.url, "batchsize": 100}))
    cli.main(
        [
            "run",
            "busiest_checkpoint_passages",
            "--data",
            awkward,
            "--jdbc",
            str(config_path),
            "--to-database",
        ],
        spark,
    )
    expected = JOBS["busiest_checkpoint_passages"](spark, awkward)
    assert Counter(
        collect_rows(database.read(spark, "topn_monitor_detail_info"))
    ) == Counter(collect_rows(expected))
