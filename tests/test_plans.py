"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date

import pytest

from waypost.analyses import cameras, flow, overlap, routes, speed, tracks
from waypost.analyses.passages import filter_by_date_range, select_valid_passages
from waypost.operators.skew import MIN_HOT_ROWS_SETTING
from waypost.plans.loads import passages_typed_load
from waypost.sources.inputs import Inputs, read_passages


@pytest.fixture
def passages(spark, awkward):
    return read_passages(spark, awkward)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(passages, plan_of):
    plan = plan_of(overlap.common_vehicles(passages, "01", "02"))
    assert (
        "In(area_id, [01,02])" in plan
        and "ReadSchema: struct<car:string,area_id:string>" in plan
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_date_range_filter_prunes_typed_table_partitions(spark, awkward, plan_of):
    plan = plan_of(
        filter_by_date_range(
            passages_typed_load(spark, awkward), date(2021, 2, 1), date(2021, 2, 2)
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2021-02-01[^]]*<= 2021-02-02", plan)


def test_fields_are_parsed_once(passages, plan_of):
    assert (
        plan_of(
            select_valid_passages(passages, ["action_time", "speed"]).filter(
                "speed > 90"
            )
        ).count("RLIKE")
        == 2
    )


def test_top_checkpoints_are_broadcast_and_limited_before_shuffle(passages, plan_of):
    assert "TakeOrderedAndProject(limit=3" in plan_of(
        flow.busiest_checkpoint_passages(passages)
    )
    plan = plan_of(speed.fastest_passages(passages))
    assert "BroadcastHashJoin" in plan and re.search(
        "WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    ("analysis", "scans"),
    [
        (cameras.camera_speed_bias, 1),
        (tracks.vehicle_tracks, 1),
        (routes.checkpoint_transitions, 1),
        (routes.frequent_routes, 2),
    ],
)
def test_plan_branches_reuse_scans(passages, plan_of, analysis, scans):
    result = analysis(passages)
    result.collect()
    assert plan_of(result).partition("== Initial Plan ==")[0].count("FileScan") == scans


def test_non_skewed_plates_require_one_shuffle(passages, plan_of, configure):
    configure(MIN_HOT_ROWS_SETTING, "1000000")
    for result in (
        tracks.vehicle_trips(passages),
        routes.checkpoint_ngrams(passages, 6),
    ):
        assert plan_of(result).count("Exchange") == 1


def test_table_bucketed_by_plate_requires_no_shuffle(
    spark, passages, plan_of, configure, tmp_path
):
    configure(MIN_HOT_ROWS_SETTING, "1000000")
    passages.write.bucketBy(4, "car").saveAsTable(
        "bucketed_passages", path=str(tmp_path / "bucketed")
    )
    bucketed = read_passages(
        spark, Inputs(catalog_tables={"passages": "bucketed_passages"})
    )
    assert "Exchange" not in plan_of(tracks.vehicle_trips(bucketed))


def test_hot_plate_is_partitioned_by_time_slice(passages, plan_of):
    assert re.search(
        r"hashpartitioning\(car#\d+, _slice#",
        plan_of(routes.checkpoint_transitions(passages)),
    )
