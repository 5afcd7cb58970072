"""Tests that sampling is exact in size, reproducible and unbiased."""

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.comparison import duckdb_rows, collect_rows
from tests.made_up import make_dataframe, make_passage
from waypost.analyses import samples
from waypost.operators.sampling import proportional_sample
from waypost.plans.samples import hourly_quotas, hourly_sample, sampled_vehicle_tracks
from waypost.sources.inputs import read_passages
from waypost.statements import get_job_sql


def test_quotas_use_exact_arithmetic(spark):
    rows = [make_passage("A", "0001", "2021-02-01 08:00:00")] * 29 + [
        make_passage("A", "0001", "2021-02-02 09:00:00")
    ] * 71
    assert sorted(
        collect_rows(samples.hourly_quotas(make_dataframe(spark, "passages", rows)))
    ) == [(8, 29, 29), (9, 71, 71)]


def test_hourly_sample_meets_quotas_and_is_stored(spark, awkward, tmp_path):
    sampled_rows = collect_rows(
        hourly_sample(spark, awkward, task_id=7, output=str(tmp_path))
    )
    quotas = {
        hour: quota
        for hour, _, quota in duckdb_rows(awkward, get_job_sql(hourly_quotas))
        if quota
    }
    assert Counter(row[0] for row in sampled_rows) == quotas
    assert all(row[0] == int(row[5][11:13]) for row in sampled_rows)
    assert Counter(row[1:] for row in sampled_rows) <= Counter(
        duckdb_rows(awkward, "SELECT * FROM passages")
    )
    stored_df = spark.read.parquet(str(tmp_path / "random_extract_car")).drop("load")
    assert Counter(collect_rows(stored_df)) == Counter(
        (7, row[4], row[5][:10], row[5][:13]) for row in sampled_rows
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward):
    passages = read_passages(spark, awkward)
    baseline = Counter(collect_rows(samples.hourly_sample(passages)))
    assert (
        Counter(
            collect_rows(
                samples.hourly_sample(passages.orderBy("speed").repartition(7))
            )
        )
        == baseline
    )
    assert Counter(collect_rows(samples.hourly_sample(passages, seed=43))) != baseline


def test_sample_larger_than_input_returns_all_valid_rows(spark):
    rows = [make_passage("A", "0001", "2021-02-01 08:00:00")] * 3 + [
        make_passage(None, "0002", "2021-02-01 23:59:59")
    ]
    sampled_rows = collect_rows(
        samples.hourly_sample(
            make_dataframe(
                spark, "passages", [*rows, make_passage("B", "0001", "soon")]
            )
        )
    )
    assert Counter(row[1:] for row in sampled_rows) == Counter(rows)


@pytest.mark.parametrize("size", [2, 6])
def test_duplicate_rows_are_sampled_with_equal_probability(spark, size):
    num_groups = 3000
    value_counts = {0: 6, 1: 3, 2: 2, 3: 1}
    values_sql = ", ".join(str(value) for value in Counter(value_counts).elements())
    df = spark.range(num_groups).selectExpr(
        "id AS pool", "0 AS stratum", f"explode(array({values_sql})) AS value"
    )
    sampled_rows = collect_rows(
        proportional_sample(
            df, ["pool"], "stratum", size, seed=1, bucket_by=["value"], buckets=3
        )
    )
    assert Counter(group for group, _, _ in sampled_rows) == dict.fromkeys(
        range(num_groups), size
    )
    assert all(
        count <= value_counts[value]
        for (_, _, value), count in Counter(sampled_rows).items()
    )
    expected = {
        value: num_groups * size * count / 12 for value, count in value_counts.items()
    }
    assert dict(Counter(value for _, _, value in sampled_rows)) == pytest.approx(
        expected, rel=0.12
    )


def test_splitting_large_buckets_bounds_sort_size_without_changing_sample(spark):
    df = spark.range(40_000).selectExpr("id % 2 AS stratum", "id div 4 AS value")
    unsplit_df, split_df = (
        proportional_sample(
            df,
            [],
            "stratum",
            10,
            seed=1,
            bucket_by=["value"],
            buckets=32,
            sorted_rows=limit,
        )
        for limit in (40_000, 100)
    )
    assert (
        Counter(collect_rows(split_df)) == Counter(collect_rows(unsplit_df))
        and unsplit_df.count() == 10
    )
    file_contents = [
        pq.read_table(urlparse(file).path).to_pydict() for file in split_df.inputFiles()
    ]
    assert (
        0
        < sum(size for columns in file_contents for size in columns.get("_size", ()))
        <= 10 * 100
    )


def test_sampled_tracks_cover_full_day(spark, awkward):
    sampled_rows = collect_rows(sampled_vehicle_tracks(spark, awkward))
    quotas_sql = """
        SELECT day, hour, least(count(*), 100 * count(*) // sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM (SELECT action_time::DATE AS day, hour(action_time) AS hour FROM tracked)
        GROUP BY day, hour
    """
    tracks_sql = "SELECT action_time::DATE, car, string_agg(monitor_id, '-->' ORDER BY place) FROM tracked GROUP BY ALL"
    points_sql = "SELECT action_time::DATE, hour(action_time), car, monitor_id, action_time FROM tracked"
    assert Counter(row[:2] for row in sampled_rows) == {
        row[:2]: row[2] for row in duckdb_rows(awkward, quotas_sql) if row[2]
    }
    assert Counter(row[:5] for row in sampled_rows) <= Counter(
        duckdb_rows(awkward, points_sql)
    )
    assert {(row[0], row[2], row[5]) for row in sampled_rows} <= set(
        duckdb_rows(awkward, tracks_sql)
    )
