"""Tests for the generic operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.made_up import table
from waypost.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    null_safe_anti_join,
    broadcast_if_small,
    tiled_join,
)
from waypost.operators.quantiles import exact_percentiles, leave_one_out_medians
from waypost.operators.ranking import with_global_row_number
from waypost.operators.sequences import merge_spans, with_row_number, with_lag_columns
from waypost.operators.skew import find_hot_keys, apply_with_hot_key_split

START = datetime(1969, 12, 31, 20)


@pytest.fixture(scope="module")
def moments():
    """Return sorted, distinct (key, time, tag) rows clustered around hour boundaries, with some hours left empty."""
    rng = random.Random(1)
    offsets = (-11, -10, -5, -1, 0, 1, 5, 10, 900, 910, 921)
    return sorted(
        {
            (
                rng.choice("aaabc"),
                START
                + timedelta(
                    hours=rng.choice((0, 1, 2, 4, 5, 9, 30)),
                    seconds=rng.choice(offsets),
                ),
                rng.choice("xy"),
            )
            for _ in range(120)
        }
    )


def make_events_df(spark, events):
    return table(spark, events, "key string, time timestamp, tag string").repartition(5)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("depth", [1, 4])
def test_with_lag_columns_matches_reference(spark, moments, sliced, depth):
    result = with_lag_columns(
        make_events_df(spark, moments),
        ["key"],
        ["time", "tag"],
        ["time"],
        sliced=sliced,
        depth=depth,
    )
    expected = [
        (*row, *(rows[i - lag][1] if i >= lag else None for lag in range(1, depth + 1)))
        for rows in group_by_key(moments)
        for i, row in enumerate(rows)
    ]
    assert Counter(collect_rows(result)) == Counter(expected)


@pytest.mark.parametrize("sliced", [False, True])
def test_with_row_number_matches_reference(spark, moments, sliced):
    result = with_row_number(
        make_events_df(spark, moments), ["key"], ["time", "tag"], "place", sliced=sliced
    )
    assert sorted(collect_rows(result)) == [
        (*row, i) for rows in group_by_key(moments) for i, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("gap", [0, 10, 7200])
def test_merge_spans_merges_across_time_slices(spark, moments, sliced, gap):
    expected = []
    for key, time, _ in moments:
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(seconds=gap)
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    spans = make_events_df(spark, moments).selectExpr(
        "key", "time AS start_time", "time AS end_time", "1L AS n"
    )
    assert (
        sorted(
            collect_rows(
                merge_spans(spans, ["key"], gap, [F.expr("sum(n) AS n")], sliced=sliced)
            )
        )
        == expected
    )


def test_find_hot_keys_returns_only_high_frequency_keys(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN '' WHEN id % 10 > 2 THEN string(id % 200) END AS key"
    )
    assert find_hot_keys(df, "key") == ["hot"]
    assert find_hot_keys(df.limit(30), "key") == []


def test_hot_key_split_processes_each_row_once(spark):
    df = table(spark, [("a",), ("b",), (None,)], "key string")
    result = apply_with_hot_key_split(
        df, "key", ["a"], lambda subset, is_hot: subset.withColumn("hot", F.lit(is_hot))
    )
    assert Counter(collect_rows(result)) == Counter(
        [("a", True), ("b", False), (None, False)]
    )


def test_global_row_number_is_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = with_global_row_number(
        spark.range(500).selectExpr("id", "id % 7 AS size"),
        [F.desc("size"), "id"],
        "rank",
    )
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    assert len(result.inputFiles()) > 1
    assert {row_id: rank for row_id, _, rank in collect_rows(result)} == {
        n: rank for rank, n in enumerate(sorted_ids, 1)
    }


def test_exact_percentiles_do_not_interpolate(spark):
    df = table(
        spark,
        [("a", value) for value in range(1, 21)] + [("b", -4)] * 3,
        "key string, value bigint",
    )
    result = exact_percentiles(
        df, ["key"], "value", {"low": 15, "next": 16, "top": 100}
    )
    assert sorted(collect_rows(result)) == [
        ("a", 20, 10.5, 3, 4, 20),
        ("b", 3, -4.0, -4, -4, -4),
    ]


def test_leave_one_out_medians(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(60), rng.choice("aabc"), rng.randrange(-3, 4))
        for _ in range(300)
    ] + [(99, "a", 1)]
    expected = set()
    for group, member, _ in rows:
        member_values = [value for g, m, value in rows if (g, m) == (group, member)]
        peer_values = [value for g, m, value in rows if g == group and m != member]
        expected.add(
            (
                group,
                member,
                len(member_values),
                median_low(member_values),
                median_low(peer_values) if peer_values else None,
            )
        )
    df = table(spark, rows, "site bigint, member string, value bigint")
    assert Counter(
        collect_rows(leave_one_out_medians(df, "site", "member", "value"))
    ) == Counter(expected)


def test_tiled_join_returns_each_match_once(spark):
    left = spark.range(90).selectExpr("IF(id < 70, 0, id % 5) AS key", "id AS a")
    right = spark.range(50).selectExpr("IF(id < 30, 0, id % 7) AS key", "id AS b")
    result = tiled_join(
        left, right, left.groupBy("key").count(), ("a", "b"), tile_rows=10
    )
    assert sorted(collect_rows(result)) == sorted(collect_rows(left.join(right, "key")))


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_null_safe_anti_join_treats_nulls_as_equal(spark, configure, limit):
    configure(BROADCAST_LIMIT_SETTING, limit)
    incoming = table(
        spark,
        [("a", None), (None, "a"), ("b", "b"), (None, None)],
        "x string, y string",
    )
    existing = table(
        spark,
        [("a", None), ("a", None), (None, None), ("c", "c")],
        "x string, y string",
    )
    assert Counter(
        collect_rows(null_safe_anti_join(incoming, existing, ["x", "y"]))
    ) == Counter([(None, "a"), ("b", "b")])


def test_broadcast_depends_on_measured_size(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_SETTING, "1000")
    for row_count, should_broadcast in ((10, True), (1000, False)):
        joined = spark.range(2000).join(
            broadcast_if_small(spark.range(row_count)), "id"
        )
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast
        assert joined.count() == row_count
