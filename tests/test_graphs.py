"""Tests for the graph algorithms on edge-case topologies and for the jobs that use them."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.comparison import duckdb_rows, collect_rows
from tests.made_up import table
from waypost.operators import graphs, joins
from waypost.operators.joins import BROADCAST_LIMIT_SETTING
from waypost.plans import investigations, network
from waypost.statements import get_job_sql

MOVE_WEIGHTS_SQL = """
    SELECT from_monitor_id, monitor_id, count(*) FROM steps WHERE from_monitor_id <> monitor_id GROUP BY ALL
"""
LINK_COSTS_SQL = """
    SELECT from_monitor_id, to_monitor_id, list_sort(list(seconds))[(count(*) + 1) // 2]
    FROM moves
    GROUP BY from_monitor_id, to_monitor_id
    QUALIFY 50 * count(*) >= sum(count(*)) OVER (PARTITION BY from_monitor_id)
"""


def query_link_costs(data_dir):
    return {
        (source, target): cost
        for source, target, cost in duckdb_rows(data_dir, LINK_COSTS_SQL)
    }


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-graph execution plans on small graphs: multiple partitions and no broadcast joins."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(graphs, "ROWS_PER_PARTITION", 4)


def test_page_rank_handles_dangling_and_isolated_nodes(spark, as_if_large):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "end", 2),
        ("c", "c", 50),
        ("lone", "lone", 1),
    ]
    ranks = dict(
        collect_rows(
            graphs.page_rank(
                table(spark, edges, "source string, target string, weight bigint")
            )
        )
    )
    assert ranks == pytest.approx(
        brute_force.page_rank(["a", "b", "c", "end", "lone"], edges), rel=1e-3
    )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark, as_if_large):
    chain = [f"n{i:02d}" for i in range(12)]
    costs = dict.fromkeys(pairwise(chain), 1)
    costs |= {("n00", "n11"): 12, ("n03", "n05"): 2, ("n04", "n01"): 1, ("x", "y"): 5}
    edges = table(
        spark,
        [(*edge, cost) for edge, cost in costs.items()],
        "source string, target string, cost bigint",
    )
    paths = collect_rows(graphs.shortest_paths(edges))
    assert {
        (a, b): (cost, hops) for a, b, cost, hops, _ in paths
    } == brute_force.shortest_paths(costs)
    assert all(
        sum(costs[link] for link in pairwise([a, *via, b])) == cost
        for a, b, cost, _, via in paths
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample([f"c{i:03d}" for i in range(60)], 60)
    edges = [
        *pairwise(chain),
        *(("zhub", f"s{i}") for i in range(30)),
        ("p", "q"),
        ("q", "p"),
    ]
    result = graphs.connected_components(
        table(spark, edges, "source string, target string")
    )
    assert sorted(collect_rows(result)) == sorted(brute_force.components(edges).items())


def test_modularity_communities_match_cliques(spark, as_if_large):
    edges = [
        (a, b, 10) for clique in ("abc", "wxy") for a, b in combinations(clique, 2)
    ]
    edges += [("c", "w", 1), ("z", "z", 9)]
    result = graphs.modularity_communities(
        table(spark, edges, "source string, target string, weight bigint")
    )
    expected = [
        ("a", 20, "a"),
        ("b", 20, "a"),
        ("c", 21, "a"),
        ("w", 21, "w"),
        ("x", 20, "w"),
        ("y", 20, "w"),
    ]
    assert sorted(collect_rows(result)) == expected


def test_checkpoint_importance_matches_reference_page_rank(spark, city):
    nodes = [
        node for (node,) in duckdb_rows(city, "SELECT DISTINCT monitor_id FROM tracked")
    ]
    ranks = dict(collect_rows(network.checkpoint_importance(spark, city)))
    assert ranks == pytest.approx(
        brute_force.page_rank(nodes, duckdb_rows(city, MOVE_WEIGHTS_SQL)), rel=1e-3
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_quickest_travel_times(spark, awkward):
    expected = [
        (*pair, *best)
        for pair, best in brute_force.shortest_paths(query_link_costs(awkward)).items()
    ]
    assert sorted(
        collect_rows(network.quickest_travel_times(spark, awkward))
    ) == sorted(expected)


def test_track_gaps_are_filled_along_shortest_paths(spark, city):
    costs = query_link_costs(city)
    shortest = brute_force.shortest_paths(costs)
    moves = duckdb_rows(
        city, "SELECT car, from_time, from_monitor_id, to_monitor_id FROM moves"
    )
    expected = [
        (*move, shortest[move[2:]][0])
        for move in moves
        if move[2:] in shortest and move[2:] not in costs
    ]
    filled = collect_rows(network.track_gap_filling(spark, city))
    assert expected and sorted(row[:5] for row in filled) == sorted(expected)
    for _, _, start, end, seconds, missed_checkpoints in filled:
        assert (
            sum(costs[link] for link in pairwise([start, *missed_checkpoints, end]))
            == seconds
        )


def test_traffic_zone_modularity_is_comparable_to_area_baseline(spark, city):
    edges = duckdb_rows(city, MOVE_WEIGHTS_SQL)
    areas = dict(
        duckdb_rows(
            city,
            "SELECT monitor_id, coalesce(mode(area_id), monitor_id) FROM typed GROUP BY 1",
        )
    )
    weighted_degrees = Counter()
    for a, b, weight in edges:
        weighted_degrees.update({a: weight, b: weight})
    result = collect_rows(network.traffic_zones(spark, city))
    zones = {checkpoint: zone for checkpoint, _, zone in result}
    assert sorted(row[:2] for row in result) == sorted(weighted_degrees.items())
    assert all(
        zone <= checkpoint and zones[zone] == zone for checkpoint, zone in zones.items()
    )
    assert brute_force.modularity(edges, zones) >= 0.95 * brute_force.modularity(
        edges, areas
    )


def test_convoy_groups_are_connected_components_of_companion_pairs(spark, awkward):
    pairs = [
        row[:2]
        for row in duckdb_rows(awkward, get_job_sql(investigations.companion_vehicles))
    ]
    groups = brute_force.components(pairs)
    group_sizes = Counter(groups.values())
    companion_counts = Counter(car for pair in pairs for car in pair)
    expected = [
        (car, group, group_sizes[group], companion_counts[car])
        for car, group in groups.items()
    ]
    assert max(group_sizes.values()) > 2
    assert sorted(collect_rows(investigations.convoy_groups(spark, awkward))) == sorted(
        expected
    )


def test_connected_components_are_correct_when_hub_edges_are_salted(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [
        (f"{hub:03d}", f"{hub + offset:03d}")
        for hub in (50, 140, 400)
        for offset in range(-45, 46)
        if offset
    ]
    result = graphs.connected_components(
        table(spark, edges, "source string, target string")
    )
    assert dict(collect_rows(result)) == brute_force.components(edges)
