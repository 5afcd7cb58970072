"""Link 64-bit fingerprints within a Hamming radius using BK-trees.

Two fingerprints that differ in at most ``radius`` bits match in at least one of ``radius + 1`` bands. Each band
is hash-partitioned into shards, so neighbours always share a shard. Each shard is indexed by one tree, or by
several if it is oversized, and the trees are joined to the shard's fingerprints, which serve as probes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import run_offsets, concat_ranges
from waypost.operators.joins import broadcast_if_small, spread
from waypost.sources.workspace import materialize

BITS = 64
DISTANCES = BITS + 1
TREE_SIZE = 2048
# Number of probes per vectorized tree traversal.
PROBE_BLOCK = 512


class BKTree(NamedTuple):
    """A BK-tree of distinct fingerprints, stored in breadth-first order with the root first.

    The edge to node ``i + 1`` has the key ``edges[i]``, encoded as ``parent * DISTANCES + distance to the parent``.
    Keys are sorted, so a node's children within a distance range are contiguous in the array.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Bulk-load the tree level by level. The first fingerprint with each new edge key becomes the child node."""
        nodes = fingerprints[:1]
        edges = np.zeros(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            keys = parents * DISTANCES + _hamming_distances(pending, nodes[parents])
            new_edges, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe and node indices for all pairs at most ``radius`` apart.

        By the triangle inequality, a probe at distance ``d`` from a node need only follow the edges from
        ``d - radius`` to ``d + radius``.
        """
        first_child = 1 + run_offsets(
            np.bincount(self.edges, minlength=len(self.nodes) * DISTANCES)
        )
        for start in range(0, len(probes), PROBE_BLOCK):
            probe_ids = np.arange(start, min(start + PROBE_BLOCK, len(probes)))
            node_ids = np.zeros(len(probe_ids), np.int64)
            while len(probe_ids):
                distances = _hamming_distances(probes[probe_ids], self.nodes[node_ids])
                is_match = distances <= radius
                yield probe_ids[is_match], node_ids[is_match]
                child_starts = first_child[
                    node_ids * DISTANCES + np.maximum(distances - radius, 0)
                ]
                counts = (
                    first_child[
                        node_ids * DISTANCES + np.minimum(distances + radius, BITS) + 1
                    ]
                    - child_starts
                )
                probe_ids = np.repeat(probe_ids, counts)
                node_ids = concat_ranges(child_starts, counts)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def hamming_links(
    fingerprints_df: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all pairs within ``radius`` bits.

    Input ``fingerprint`` values must be distinct. Each task emits a spanning forest of its matches, so the edge
    count of a dense cluster is linear in its size rather than quadratic. Each tree holds at most about
    ``tree_size`` nodes. Trees are broadcast if their measured size allows, and shuffled otherwise.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}: {radius}")
    trees_df = materialize(
        _partition_shards(fingerprints_df, radius, tree_size).mapInArrow(
            _build_trees, "shard long, part long, nodes binary, edges binary"
        )
    )
    # Edges are undirected, so each part only probes trees with an equal or lower part number.
    probes_df = trees_df.selectExpr(
        "shard", "part AS own", "nodes AS probes", "explode(sequence(0L, part)) AS part"
    )
    joined_df = spread(probes_df, "shard", "own", "part").join(
        broadcast_if_small(trees_df), ["shard", "part"]
    )
    return joined_df.select("nodes", "edges", "probes").mapInArrow(
        partial(_probe_trees, radius), "source long, target long"
    )


def _partition_shards(
    fingerprints_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    num_bands = radius + 1
    shards_per_band = 2 * fingerprints_df.count() // tree_size + 1

    def build_shard_expr(band: int) -> str:
        low = band * BITS // num_bands
        high = (band + 1) * BITS // num_bands
        band_expr = f"shiftrightunsigned(shiftleft(fingerprint, {BITS - high}), {BITS - high + low})"
        return f"pmod(xxhash64({band_expr}), {shards_per_band}) * {num_bands} + {band}"

    shard_exprs = ", ".join(map(build_shard_expr, range(num_bands)))
    members_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({shard_exprs})) AS shard"
    )
    oversized_df = (
        members_df.groupBy("shard")
        .agg(F.expr(f"ceil(count(*) / {tree_size}) AS parts"))
        .filter("parts > 1")
    )
    return (
        members_df.join(broadcast_if_small(oversized_df), "shard", "left")
        .groupBy(
            "shard", F.expr("pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS part")
        )
        .agg(F.expr("sort_array(collect_list(fingerprint)) AS members"))
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.of(members.values.to_numpy()) for members in batch["members"]]
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "part": batch["part"],
                "nodes": pa.array(
                    [tree.nodes.tobytes() for tree in trees], pa.binary()
                ),
                "edges": pa.array(
                    [tree.edges.astype(np.int32).tobytes() for tree in trees],
                    pa.binary(),
                ),
            }
        )


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, edges, probes in zip(*batch.columns):
            tree = BKTree(
                np.frombuffer(nodes.as_py(), np.int64),
                np.frombuffer(edges.as_py(), np.int32),
            )
            probes = np.frombuffer(probes.as_py(), np.int64)
            members, member_ids = np.unique(
                np.append(probes, tree.nodes), return_inverse=True
            )
            roots = np.arange(len(members))
            for probe_ids, node_ids in tree.within(probes, radius):
                roots = _union_sets(
                    roots, member_ids[probe_ids], member_ids[len(probes) + node_ids]
                )
            has_parent = members != members[roots]
            yield pa.record_batch(
                {"source": members[has_parent], "target": members[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and exit, ``roots`` maps every element to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
