"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns ``source`` and ``target``. Every algorithm runs to convergence and checkpoints
its state to shared storage between passes, so losing an executor costs at most one pass.
Only the final state is retained after the call returns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.joins import broadcast_if_small, salted_join, spread
from waypost.sources.workspace import materialize, tidied

# Iterations chained into one Spark job before the state is checkpointed and tested for convergence.
STEPS_PER_PASS = 8
ROWS_PER_PARTITION = 250_000


def _get_partition_count(rows: int) -> int:
    """Scale the partition count with graph size, since scheduling overhead dominates on small graphs."""
    return rows // ROWS_PER_PARTITION + 1


@tidied
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node`` from edges with a ``weight``. The ranks sum to 1.

    Self-loops only declare a node. Dangling nodes distribute their rank evenly across all nodes, which
    is equivalent to dropping that rank and normalising at the end. Iteration stops once no value
    changes by more than ``tolerance`` times the reset probability, at which point every rank is within
    twice the tolerance of its true value.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1: {damping}")
    edges = materialize(edges)
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    out_edges = edges.filter("source <> target")
    edges_with_totals = out_edges.join(
        out_edges.groupBy("source").agg(F.sum("weight").alias("leaving")), "source"
    )
    # Zero-weight self-loops keep every node in the state and carry its previous rank forward.
    links = broadcast_if_small(
        edges_with_totals.selectExpr(
            "source AS node", "target", "weight / leaving AS share"
        ).unionByName(nodes.selectExpr("node", "node AS target", "0D AS share"))
    )
    new_rank = F.expr(f"{1 - damping}D + {damping}D * sum(rank * share) AS rank")
    prev_rank = F.expr("max(IF(node = target, rank, NULL)) AS before")
    state = nodes.selectExpr("node", "1D AS rank")
    num_partitions = _get_partition_count(edges.count())
    while True:
        state = spread(state, "node", at_most=num_partitions)
        for _ in range(STEPS_PER_PASS):
            state = state.join(links, "node").groupBy("target").agg(new_rank, prev_rank)
            state = state.withColumnRenamed("target", "node")
        state = materialize(state)
        max_delta, total_rank = state.selectExpr(
            "max(abs(rank - before))", "sum(rank)"
        ).first()
        if max_delta is None or max_delta <= tolerance * (1 - damping):
            return state.select(
                "node", (F.col("rank") / (total_rank or 1.0)).alias("rank")
            )


@tidied
def shortest_paths(edges: DataFrame, with_via: bool = True) -> DataFrame:
    """Find the lowest-cost path from each ``source`` to every other reachable ``target``.

    Edges must have a positive ``cost``. The result has the path's ``cost``, its number of ``hops`` and,
    if ``with_via`` is set, its intermediate nodes in ``via``. Ties are broken by fewest hops, then lowest ``via``.
    Only paths that improved in the previous iteration are extended. The state is partitioned by source, so
    when the edges are broadcast, the iterations within a pass need no shuffle.
    """
    edges = materialize(edges.filter("source <> target"))
    # Zero-cost self-loops keep every known path in the state.
    self_loops = edges.selectExpr(
        "target", "target AS next", "0L AS step_cost"
    ).distinct()
    links = broadcast_if_small(
        edges.selectExpr(
            "source AS target", "target AS next", "cost AS step_cost"
        ).unionByName(self_loops)
    )
    via_field = (
        "IF(next = target, via, array_append(via, target)) AS via, " if with_via else ""
    )
    best_path = F.expr(
        "min(struct(cost + step_cost AS cost, hops + int(next <> target) AS hops, "
        f"{via_field}next <> target AS improved)) AS best"
    )
    state = edges.selectExpr(
        "source",
        "target",
        "cost",
        "1L AS hops",
        "slice(array(source), 1, 0) AS via",
        "true AS improved",
    )
    num_partitions = _get_partition_count(edges.count() ** 2)
    while not state.filter("improved").isEmpty():
        state = spread(state, "source", at_most=num_partitions)
        for _ in range(STEPS_PER_PASS):
            candidates = state.join(links, "target").filter(
                "next = target OR improved AND next <> source"
            )
            state = (
                candidates.groupBy("source", "next")
                .agg(best_path)
                .selectExpr("source", "next AS target", "best.*")
            )
        state = materialize(state)
    return state.drop("improved") if with_via else state.drop("improved", "via")


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.selectExpr(f"inline({both_directions})", *extra_columns)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each ``source``'s out-degree (``count``) and the ``lowest`` id among itself and its targets."""
    aggregates = F.expr("least(source, min(target)) AS lowest"), F.expr(
        "count(*) AS count"
    )
    return materialize(edges.groupBy("source").agg(*aggregates))


@tidied
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the lowest node id in it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain needs only a few passes. No step collects a
    node's adjacency list, and salted joins spread the edges of high-degree nodes across tasks.
    """
    state = materialize(
        edges.filter("source <> target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )
    while True:
        node_stats = _aggregate_neighbours(_symmetrize_edges(state))
        # The graph has converged to stars once every node with a lower neighbour has degree 1.
        if node_stats.filter("count > 1 AND lowest < source").isEmpty():
            break
        large_star = salted_join(
            _symmetrize_edges(state).filter("target > source"),
            node_stats,
            "source",
            node_stats,
        ).selectExpr("target AS source", "lowest AS target")
        large_star_stats = _aggregate_neighbours(large_star)
        small_star = salted_join(
            large_star, large_star_stats, "source", large_star_stats
        ).selectExpr(
            "IF(target = lowest, source, target) AS source", "lowest AS target"
        )
        state = materialize(small_star.distinct())
    return state.selectExpr(
        "explode(array(source, target)) AS node", "target AS component"
    ).distinct()


@tidied
def modularity_communities(edges: DataFrame) -> DataFrame:
    """Detect communities by greedy modularity maximisation over undirected edges with a ``weight``.

    Returns each ``node``, its ``strength`` (weighted degree) and its ``community``, identified by the
    lowest node id in it. Each pass merges communities in parallel and then contracts the graph,
    until no merge would increase modularity. The algorithm is deterministic.
    """
    graph = materialize(_symmetrize_edges(edges.filter("source <> target"), "weight"))
    edge_count, total_weight = graph.selectExpr(
        "count(*)", "coalesce(sum(weight), 1)"
    ).first()
    members = materialize(
        graph.groupBy("source")
        .sum("weight")
        .toDF("node", "strength")
        .selectExpr("*", "node AS group", "true AS moved")
    )
    while not members.filter("moved").isEmpty():
        contracted = (
            graph.join(members.selectExpr("node AS source", "group"), "source")
            .join(members.selectExpr("node AS target", "group AS host"), "target")
            .repartition(_get_partition_count(edge_count), "group", "host")
            .groupBy("group", "host")
            .agg(F.expr("sum(weight) AS weight"))
        )
        merged = members.join(
            _find_best_merges(contracted, total_weight), "group", "left"
        )
        members = materialize(
            merged.selectExpr(
                "node",
                "strength",
                "coalesce(host, group) AS group",
                "host IS NOT NULL AS moved",
            )
        )
    community_ids = members.groupBy("group").agg(F.expr("min(node) AS community"))
    return members.join(community_ids, "group").select("node", "strength", "community")


def _find_best_merges(group_edges: DataFrame, total_weight: int) -> DataFrame:
    """Return each ``group`` to merge in this pass and the ``host`` group it merges into.

    Each group selects the neighbour with the highest modularity gain, normalised by their strengths. It merges
    only if that neighbour is stronger and is not itself merging, so merges never chain. The endpoints of the
    highest-gain edge select each other, so every pass makes progress while a positive gain remains.
    """
    strengths = {
        f"{side}_strength": F.sum("weight").over(Window.partitionBy(side))
        for side in ("group", "host")
    }
    candidates = (
        group_edges.withColumns(strengths)
        .withColumn("sizes", F.expr("double(group_strength) * host_strength"))
        .withColumn("gain", F.expr(f"(weight - sizes / {total_weight}) / sqrt(sizes)"))
        .filter("group <> host AND gain > 0")
        .groupBy("group", "group_strength")
        .agg(F.expr("min(struct(-gain, host, host_strength)) AS best"))
        .select("group", "group_strength", "best.host", "best.host_strength")
        .filter(
            "host_strength > group_strength OR host_strength = group_strength AND host > group"
        )
    )
    return candidates.join(
        candidates.selectExpr("group AS host"), "host", "left_anti"
    ).select("group", "host")
