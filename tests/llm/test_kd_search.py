import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import get_executed_plan, table, with_conflicting_columns
from waypost.llm import kd_search
from waypost.llm.kd_search import (
    NO_SCORE,
    TopKCandidates,
    KDTree,
    quantise_vector,
    top_inner_products,
)
from waypost.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), key)
            for key, vec in vectors.items()
            if key != query_id
        ]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("dimensions", "spread"), [(3, 2), (16, 100), (4, 10**9)])
def test_search_matches_brute_force_with_shards_and_ties(
    spark, monkeypatch, dimensions, spread
):
    monkeypatch.setattr(kd_search, "BLOCKS_PER_TASK", 8)
    points = np.random.default_rng(1).integers(-spread, spread + 1, (600, dimensions))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -300))
    df = table(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = top_inner_products(
        df.filter("vec_id % 7 = 0"), df, 5, shard_size=100, block_size=4, leaf_size=8
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        {key: v for key, v in vectors.items() if key % 7 == 0}, vectors, 5
    )
    assert "NestedLoop" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_bounding_boxes_are_tight_and_prune_most_leaves(monkeypatch):
    rng = np.random.default_rng(2)
    tree = KDTree.of(
        np.arange(5000), rng.integers(-1000, 1000, (5000, 3)), leaf_size=16
    )
    for (start, stop), box in zip(tree.spans, tree.boxes):
        assert box.tolist() == [
            *tree.points[start:stop].min(axis=0),
            *tree.points[start:stop].max(axis=0),
        ]
    original_offer = TopKCandidates.offer
    score_counts = []
    monkeypatch.setattr(
        TopKCandidates,
        "offer",
        lambda *args: score_counts.append(args[3].size) or original_offer(*args),
    )
    tree.search(
        np.full(20, -1), rng.integers(-1000, 1000, (20, 3)), np.full(20, NO_SCORE), 5
    )
    assert sum(score_counts) < 0.15 * 20 * 5000


def test_handles_edge_cases_and_conflicting_columns(spark):
    valid = {
        1: [0.5, -0.001],
        2: [1.0],
        3: [],
        -(2**63): [-1.0, 2.0, 3.0],
        2**63 - 1: [0.25] * 5000,
    }
    invalid = {
        4: None,
        5: [1.0, None],
        6: [math.nan],
        7: [1.0, -math.inf],
        8: [1e30],
        9: [1e10],
        None: [9.0],
    }
    df = table(
        spark,
        [*valid.items(), *invalid.items(), (2, [1.0]), (2, [5.0])],
        "vec_id long, x array<double>",
    )
    vectors_df = with_conflicting_columns(
        df.withColumn("vector", quantise_vector("x", 256)), "score rank lot shard"
    )
    quantised = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid.items()
    }
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 5, shard_size=1).collect()
    ) == brute_force_top_k(quantised, quantised, 5)


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert all(
        top_inner_products(*dfs, 5).collect() == []
        for dfs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_nearest_embeddings_matches_brute_force_on_sample_data(spark, small_city):
    rows = pq.read_table(f"{small_city}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    queries = {key: vector for key, vector in vectors.items() if key % 50 == 0}
    assert sorted(nearest_embeddings(spark, small_city).collect()) == brute_force_top_k(
        queries, vectors, 5
    )
