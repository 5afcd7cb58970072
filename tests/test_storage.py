"""Tests for table storage, result tables and incremental loads, focusing on idempotency and failure recovery."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.comparison import duckdb_rows, collect_rows
from tests.faults import crash_after_each_move
from tests.made_up import make_dataframe, make_passage, table, write_inputs
from waypost.incremental.daily_flow import DailyFlow
from waypost.incremental.history import PassageHistory
from waypost.incremental.tracks import StoredTracks
from waypost.plans import flow, health, loads, network, speed, tasks, tracks
from waypost.sources import tables
from waypost.sources.folders import Folder, OwnFolders
from waypost.sources.results import RESULT_TABLES
from waypost.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    SnapshotTable,
    StreamTable,
    resolve_snapshot_folder,
)
from waypost.sources.workspace import (
    OUTPUT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


def content(folder, table_name):
    return folder.spark.read.parquet(resolve_snapshot_folder(folder / table_name).path)


def test_append_table_skips_existing_label(spark, folder):
    append_table = AppendTable(folder / "t", SCHEMA)
    assert append_table.read().collect() == []
    append_table.append(table(spark, [("a", 1)], SCHEMA), "first")
    assert collect_rows(
        append_table.append(table(spark, [("a", 9)], SCHEMA), "first")
    ) == [("a", 1)]
    append_table.append(table(spark, [("a", 1)], SCHEMA))
    assert collect_rows(append_table.read()) == [("a", 1)] * 2


def test_failed_write_leaves_table_unchanged(spark, folder):
    snapshot_table = SnapshotTable(folder / "t", SCHEMA)
    snapshot_table.replace(table(spark, [("a", 1)], SCHEMA), "first")
    failing_df = spark.range(9).selectExpr(
        "'b' AS key", "IF(id < 8, id, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        snapshot_table.replace(failing_df, "second")
    assert collect_rows(snapshot_table.read()) == [("a", 1)]
    assert collect_rows(
        snapshot_table.replace(table(spark, [("b", 2)], SCHEMA), "second")
    ) == [("b", 2)]
    assert collect_rows(snapshot_table.read(before="second")) == [("a", 1)]


def test_rejects_path_traversal_in_label(spark, folder):
    with pytest.raises(ValueError, match="label"):
        AppendTable(folder / "t", SCHEMA).append(
            table(spark, [], SCHEMA), "../elsewhere"
        )


def test_daily_table_overwrites_only_affected_partitions(spark, folder):
    schema = "day date, value bigint"
    first_day = date(2021, 2, 1)
    second_day = date(2021, 2, 2)
    daily_table = DailyTable(folder / "t", schema, "day")
    daily_table.replace_days(
        table(spark, [(first_day, 1), (second_day, 2), (second_day, 3)], schema), "a"
    )
    daily_table.replace_days(table(spark, [(second_day, 4)], schema), "b")
    assert sorted(collect_rows(daily_table.read())) == [(first_day, 1), (second_day, 4)]


def test_keyed_table_compacts_and_removes_only_its_own_old_versions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
    monkeypatch.setattr(tables, "RETAINED_VERSIONS", 2)
    KeyedTable(folder / "t", SCHEMA, ["key"]).upsert(
        table(spark, [("old", 0), ("k0", 0)], SCHEMA), "earlier-run"
    )
    keyed_table = KeyedTable(folder / "t", SCHEMA, ["key"])
    for batch_id in range(1, 8):
        keyed_table.upsert(
            table(
                spark,
                [(f"k{batch_id % 2}", None if batch_id == 7 else batch_id)],
                SCHEMA,
            ),
            f"batch-{batch_id}",
        )
    assert sorted(collect_rows(keyed_table.read())) == [
        ("k0", 6),
        ("k1", None),
        ("old", 0),
    ]
    labels = [name.rpartition(".")[2] for name in (folder / "t").names("version=")]
    assert labels == ["earlier-run", "batch-5", "batch-6", "batch-7"]


def test_existing_folder_cannot_be_claimed_for_cleanup(folder):
    with pytest.raises(FileExistsError):
        OwnFolders().claim(folder)


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (health.checkpoint_health_report, "monitor_state"),
        (flow.checkpoint_flow_ranking, "topn_monitor_car_count"),
        (flow.busiest_checkpoint_passages, "topn_monitor_detail_info"),
        (speed.fastest_passages, "top10_speed_detail"),
        (tracks.vehicle_tracks, "car_track"),
    ],
)
def test_each_run_appends_to_its_result_table(spark, awkward, folder, job, name):
    first, second = (
        job(spark, awkward, task_id=task_id, output=folder.path) for task_id in (1, 2)
    )
    stored_df = spark.read.parquet((folder / name).path).drop("load")
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in stored_df.dtypes)
        == RESULT_TABLES[name]
    )
    columns = [column for column in stored_df.columns if column in first.columns]
    assert Counter(collect_rows(stored_df.select(*columns))) == Counter(
        collect_rows(first.unionByName(second).select(*columns))
    )


def test_loads_and_exports_are_idempotent(spark, awkward, folder):
    for job in (
        loads.passages_typed_load,
        tasks.task_passages_export,
        loads.passage_history_merge,
    ):
        first_result = Counter(collect_rows(job(spark, awkward, output=folder.path)))
        assert (
            Counter(collect_rows(job(spark, awkward, output=folder.path)))
            == first_result
        )
    bad_lines = duckdb_rows(
        awkward,
        "SELECT message_id, line FROM lines ANTI JOIN good_lines USING (message_id)",
    )
    quarantine_df = content(folder, "passage_history_quarantine")
    assert sorted(collect_rows(quarantine_df.select("message_id", "line"))) == sorted(
        bad_lines
    )


def test_interrupted_merge_can_be_retried(spark, folder, monkeypatch):
    old_rows = [
        make_passage("A", "0001", f"2021-02-0{day} 08:00:00") for day in (1, 1, 2)
    ] + [make_passage("A", "0001", "no date")]
    new_rows = [make_passage("B", "0001", f"2021-02-0{day} 08:00:00") for day in (2, 3)]
    lines = [
        (message_id, datetime(2021, 2, 9), row.line())
        for message_id, row in enumerate(old_rows + new_rows + new_rows)
    ]
    messages = make_dataframe(spark, "passage_lines", lines)
    history = PassageHistory(folder)
    for step in (
        lambda: history.start_from(make_dataframe(spark, "passages", old_rows)),
        lambda: history.merge(messages),
    ):
        with crash_after_each_move(monkeypatch), pytest.raises(
            OSError, match="simulated crash"
        ):
            step()
        step()
    expected = [(*row, "history") for row in old_rows] + [
        (*row, "feed") for row in new_rows
    ]
    assert Counter(collect_rows(history.read())) == Counter(expected)
    assert collect_rows(history.quarantine.read().select("message_id", "reason")) == [
        (3, "bad_date")
    ]


def test_loads_quarantine_rejected_rows(spark, awkward, folder):
    loads.passage_lines_parse(spark, awkward, output=folder.path)
    bad_lines = duckdb_rows(
        awkward,
        "SELECT message_id, line FROM lines ANTI JOIN good_lines USING (message_id)",
    )
    quarantine_df = content(folder, "quarantined_lines").filter("reason IS NOT NULL")
    assert sorted(collect_rows(quarantine_df.select("message_id", "line"))) == sorted(
        bad_lines
    )
    loads.camera_registry_load(spark, awkward, output=folder.path)
    rejected_cameras = collect_rows(content(folder, "incomplete_cameras"))
    assert Counter(rejected_cameras) == Counter(
        [("0001", ""), (None, "10010"), ("", None)]
    )


@pytest.mark.parametrize("values", [[], [1, None], [-1], [1, -1, None, -2]])
def test_single_write_populates_valid_and_reject_tables(spark, folder, values):
    df = table(spark, [("a", value) for value in values], SCHEMA)
    valid_table = SnapshotTable(folder / "kept", SCHEMA, ["key"])
    reject_table = SnapshotTable(folder / "rejects", "value bigint")
    result = valid_table.replace_sifting(df, df["value"] < 0, reject_table)
    assert Counter(collect_rows(result)) == Counter(
        ("a", value) for value in values if (value or 0) >= 0
    )
    assert Counter(collect_rows(reject_table.read())) == Counter(
        (value,) for value in values if (value or 0) < 0
    )
    assert not (valid_table.folder / "_staging").names("")


def test_late_rows_update_totals_and_tracks_exactly_once(spark, folder):
    initial_rows = [
        make_passage("A", "0001", "2021-02-01 08:00:00", 91),
        make_passage("A", "0003", "2021-02-02 08:00:00"),
    ]
    late_rows = [
        make_passage("A", "0001", "2021-02-01 09:00:00", 61),
        make_passage("A", "0002", "2021-02-01 08:30:00", "ERR"),
    ]
    daily_flow = DailyFlow(folder)
    stored_tracks = StoredTracks(folder)
    for rows, label in (
        (initial_rows, "first"),
        (late_rows, "second"),
        (late_rows, "second"),
        (initial_rows, "first"),
    ):
        daily_flow.apply(make_dataframe(spark, "passages", rows), label)
        stored_tracks.apply(make_dataframe(spark, "passages", rows), label)
    assert sorted(collect_rows(daily_flow.outcomes("second"))) == [
        (date(2021, 2, 1), "0001", 2, 1, 1, 0, "updated"),
        (date(2021, 2, 1), "0002", 1, 0, 0, 0, "inserted"),
        (date(2021, 2, 2), "0003", 1, 0, 0, 1, "kept"),
    ]
    assert collect_rows(stored_tracks.read("second").drop("last_seen")) == [
        ("A", "0001-->0002-->0001-->0003", 2, 2)
    ]
    assert all(
        ".first/" in file
        for file in daily_flow.read().inputFiles()
        if "pass_day=2021-02-02" in file
    )


def test_overlapping_date_ranges_are_not_double_counted(spark, tmp_path):
    late_rows = [
        make_passage("A", "0001", "2021-02-01 08:00:00")._replace(
            date=f"2021-02-0{day}"
        )
        for day in (1, 2, 3, 4)
    ]
    input_dir = write_inputs(tmp_path / "data", passages=late_rows)

    def upsert_and_count(first_day, last_day):
        date_range = {
            "new_from": date(2021, 2, first_day),
            "new_until": date(2021, 2, last_day),
        }
        return (
            loads.daily_flow_upsert(
                spark, input_dir, **date_range, output=str(tmp_path)
            )
            .first()
            .passage_count
        )

    assert [
        upsert_and_count(2, 2),
        upsert_and_count(3, 3),
        upsert_and_count(3, 3),
        upsert_and_count(3, 4),
    ] == [2, 3, 3, 4]


@pytest.mark.parametrize(
    ("job", "changing"),
    [(loads.daily_flow_upsert, 1), (loads.vehicle_tracks_update, 3)],
)
def test_incremental_load_matches_full_rebuild_and_rejects_modified_days(
    spark, tmp_path, job, changing
):
    rows = [
        make_passage("A", f"000{day - 9}", f"2021-02-{day} 08:00:00")
        for day in (11, 12)
    ]
    new_rows = [
        make_passage("A", "0002", "2021-02-11 07:00:00")._replace(date=day)
        for day in ("2021-02-13", "2021-02-10")
    ]

    def run_job(input_name, passages, output_name):
        input_dir = write_inputs(tmp_path / input_name, passages=passages)
        return sorted(
            collect_rows(job(spark, input_dir, output=str(tmp_path / output_name)))
        )

    run_job("two", rows, "kept")
    incremental, rerun = (run_job("three", rows + new_rows, "kept") for _ in range(2))
    assert incremental == rerun
    assert [row[:-changing] for row in incremental] == [
        row[:-changing] for row in run_job("three", rows + new_rows, "rebuilt")
    ]
    with pytest.raises(ValueError, match="2021-02-12 have changed"):
        run_job("changed", rows + new_rows + rows[1:], "kept")


def test_keyed_table_defers_base_compaction_until_deltas_are_large(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 3)
    monkeypatch.setattr(tables, "RETAINED_VERSIONS", 1)
    keyed_table = KeyedTable(folder / "t", SCHEMA, ["key"])
    keyed_table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "id AS value"), "base"
    )
    for batch_id in range(6):
        keyed_table.upsert(
            table(spark, [(str(batch_id % 2), -batch_id)], SCHEMA), f"batch-{batch_id}"
        )
    assert keyed_table.labels()[0] == "base" and len(keyed_table.labels()) <= 3
    assert sorted(collect_rows(keyed_table.read().filter("value < 3"))) == [
        ("0", -4),
        ("1", -5),
        ("2", 2),
    ]
    for batch_id in range(3):
        keyed_table.upsert(
            spark.range(20_000).selectExpr("string(id) AS key", "id + 7 AS value"),
            f"large-{batch_id}",
        )
    assert (
        "base" not in keyed_table.labels()
        and keyed_table.read().filter("value = key + 7").count() == 20_000
    )


def test_interrupted_stream_table_compaction_does_not_duplicate_rows(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
    schema = "time timestamp, value bigint"
    rows = [(datetime(2021, 2, 1, 23, 59, second), second) for second in range(3)]

    def append_after_restart(batch_id):
        return StreamTable(folder / "t", schema, "time").append(
            table(spark, [rows[batch_id]], schema), batch_id
        )

    append_after_restart(0)
    append_after_restart(1)
    with crash_after_each_move(monkeypatch), pytest.raises(
        OSError, match="simulated crash"
    ):
        append_after_restart(2)
    assert (
        collect_rows(append_after_restart(2))
        == collect_rows(append_after_restart(2))
        == rows[2:]
    )
    assert (
        sorted(collect_rows(StreamTable(folder / "t", schema, "time").read())) == rows
    )


def test_graph_job_cleans_up_its_unreferenced_scratch_folders(spark, awkward):
    existing_df = materialize(spark.range(3))
    scratch_root = Folder(spark, f"{get_shared_folder(spark)}/waypost")
    existing_folders = set(scratch_root.names("scratch-"))
    result = network.checkpoint_importance(spark, awkward)
    assert set(scratch_root.names("scratch-")) == existing_folders | {
        file.split("/")[-2] for file in result.inputFiles()
    }
    assert existing_df.count() == 3 and result.count() > 0


def test_runs_append_to_configured_output_by_default(spark, awkward, folder, configure):
    configure(OUTPUT_SETTING, folder.path)
    counts = [flow.checkpoint_flow_ranking(spark, awkward).count() for _ in range(2)]
    assert content(folder, "topn_monitor_car_count").count() == sum(counts)


def test_task_run_populates_all_result_tables_unless_task_is_invalid(
    spark, awkward, folder, capsys
):
    assert tasks.task_analysis_run(
        spark, awkward, task_id=5, output=folder.path
    ).isEmpty() and not folder.names("")
    tasks.task_analysis_run(spark, awkward, task_id=2, output=folder.path)
    assert all(
        collect_rows(content(folder, name).select("task_id").distinct()) == [(2,)]
        for name in RESULT_TABLES
    )
    stdout = capsys.readouterr().out
    assert "dummy-c\n" in stdout and "transition_count" in stdout
