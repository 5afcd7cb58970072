"""Exact maximum inner product search, using one KD-tree per shard of vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both stay bounded in size however
many vectors are identical. Each block first searches a single shard. The k-th score found there becomes the
query's threshold on all shards, which enables early pruning and keeps lower-scoring candidates out of the shuffle.

Bounding boxes prune well on clustered or low-dimensional vectors. On uniformly distributed, high-dimensional
vectors, most leaves are visited, and the search costs about as much as a blocked matrix multiplication.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from waypost.llm.arrays import run_indices, concat_ranges
from waypost.llm.frames import get_shuffle_partitions
from waypost.operators.joins import spread
from waypost.operators.ranking import top_n_per_group
from waypost.sources.workspace import materialize, tidied

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
# With squared norms below this limit, every inner product fits in a long.
MAX_SQUARED_LENGTH = 9.2e18
# Integers up to this limit are exact as doubles, for which matrix multiplication is much faster.
EXACT_DOUBLE_LIMIT = 2.0**52
# Maximum number of query blocks and shard trees per task. A task receives each of them only once.
BLOCKS_PER_TASK = 128
SHARDS_PER_TASK = 32

_HITS_SCHEMA = "query_id long, vec_id long, score long"


class TopKCandidates:
    """Running top ``k`` candidates per query, best first. Unfilled slots hold the query's score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.open = np.ones(self.scores.shape, bool)

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, mask: np.ndarray
    ) -> None:
        """Update the top k from ``scores`` (``queries`` by candidate ``ids``), using entries where ``mask`` is true."""
        k = self.scores.shape[1]
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        rows, columns = np.nonzero(
            mask & ((scores > kth_score) | ((scores == kth_score) & (ids <= kth_id)))
        )
        updated = queries[np.unique(rows)]
        query_indices = np.append(np.repeat(updated, k), queries[rows])
        all_scores = np.append(self.scores[updated], scores[rows, columns])
        all_ids = np.append(self.ids[updated], ids[columns])
        all_open = np.pad(self.open[updated].ravel(), (0, len(rows)))
        order = np.lexsort((all_open, all_ids, ~all_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated], self.open[updated] = (
            all_scores[top_k],
            all_ids[top_k],
            all_open[top_k],
        )


class KDTree(NamedTuple):
    """A balanced, array-backed KD-tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Node ``i`` covers the ``points`` in range ``spans[i]``. Its bounding box ``boxes[i]`` holds the minima, then maxima.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KDTree":
        """Build a tree by median splits on the widest dimension until no leaf exceeds ``leaf_size`` points."""
        num_internal_nodes = (
            1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        ) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        for node in range(2 * num_internal_nodes + 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append(np.append(low, high))
            if node < num_internal_nodes:
                half = (stop - start) // 2
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points[:, (high - low).argmax()], half)
                ]
                spans += [(start, start + half), (start + half, stop)]
        return cls(ids[order], points[order], np.array(spans), np.array(boxes))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> TopKCandidates:
        """Return each query's top ``k`` points that score at least its threshold, excluding its own id.

        All queries share one best-first traversal, which always visits the node with the highest upper bound.
        A query prunes a subtree as soon as no point in its bounding box could reach the query's k-th score.
        """
        num_dims = self.points.shape[1]
        queries = np.pad(
            queries[:, :num_dims], ((0, 0), (0, max(num_dims - queries.shape[1], 0)))
        )
        # The upper bound uses the box minimum where the query component is negative, and the maximum elsewhere.
        signed_parts = np.hstack(
            [np.minimum(queries, 0), np.maximum(queries, 0)]
        ).astype(float)
        max_abs_score = (
            np.abs(signed_parts).sum(axis=1).max() * np.abs(self.boxes[0]).max()
        )
        dtype, tolerance = (
            (float, 0.0)
            if max_abs_score < EXACT_DOUBLE_LIMIT
            else (np.int64, max_abs_score * 1e-9)
        )
        queries = queries.astype(dtype)
        top_k = TopKCandidates(thresholds, k)

        heap = [
            (0.0, 0, np.arange(len(queries)), signed_parts @ self.boxes[0] + tolerance)
        ]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.scores[active, -1]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                children = [2 * node + 1, 2 * node + 2]
                for child, bounds in zip(
                    children, self.boxes[children] @ signed_parts[active].T + tolerance
                ):
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            else:
                leaf = slice(*self.spans[node])
                scores = (queries[active] @ self.points[leaf].astype(dtype).T).astype(
                    np.int64
                )
                top_k.offer(
                    active,
                    self.ids[leaf],
                    scores,
                    query_ids[active, None] != self.ids[leaf],
                )
        return top_k


def quantise_vector(vector: str | Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)`` as a long. Non-finite or out-of-range values become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


@tidied
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 1024,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id. Ties are broken by the lower id. Shorter vectors, including empty ones, are zero-padded.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a long.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Empty input gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive: {k}")
    shards, shard_count = _group_into_buckets(vectors, shard_size)
    blocks, block_count = _group_into_buckets(queries, block_size)
    trees = materialize(
        shards.applyInArrow(
            lambda rows: _build_shard_tree(rows, leaf_size), "shard long, tree binary"
        )
    )
    blocks = blocks.applyInArrow(_build_query_block, "block long, queries binary")

    initial_pairs = blocks.withColumn("shard", F.col("block") % shard_count).join(
        trees, "shard", "left"
    )
    blocks_with_thresholds = materialize(
        initial_pairs.mapInArrow(
            partial(_update_score_thresholds, k), "block long, queries binary"
        )
    )
    hits = _pair_trees_with_query_blocks(
        trees, shard_count, blocks_with_thresholds, block_count
    ).mapInArrow(partial(_search_neighbours, k), _HITS_SCHEMA)
    ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _pair_trees_with_query_blocks(
    trees: DataFrame, shard_count: int, blocks: DataFrame, block_count: int
) -> DataFrame:
    """Cross join trees with query blocks by replicating both over a grid and partitioning by grid cell."""
    grid_cols = ceil(block_count / BLOCKS_PER_TASK)
    grid_rows = min(
        shard_count,
        max(
            ceil(shard_count / SHARDS_PER_TASK),
            ceil(get_shuffle_partitions(trees) / grid_cols),
        ),
    )
    tree_replicas = trees.selectExpr(
        "tree",
        f"shard % {grid_rows} AS row",
        f"explode(sequence(0L, {grid_cols - 1})) AS column",
    )
    block_replicas = blocks.selectExpr(
        "queries",
        f"explode(sequence(0L, {grid_rows - 1})) AS row",
        f"block % {grid_cols} AS column",
    )
    join_keys = ["row", "column"]
    return (
        spread(tree_replicas, *join_keys)
        .join(spread(block_replicas, *join_keys).hint("merge"), join_keys)
        .select("tree", "queries")
    )


def _group_into_buckets(rows: DataFrame, size: int) -> tuple[GroupedData, int]:
    """Hash valid, deduplicated vectors into buckets of about ``size`` rows. Return the groups and the bucket count."""
    valid_vectors = materialize(
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter(
            f"vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < {MAX_SQUARED_LENGTH}"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_buckets = valid_vectors.count() // size + 1
    return (
        valid_vectors.withColumn(
            "lot", F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        ).groupBy("lot"),
        num_buckets,
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), matrix


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one binary value, downcasting each to the smallest dtype that fits."""
    buffer = BytesIO()
    np.savez(
        buffer,
        *(
            array.astype(np.min_scalar_type(min(array.min(), ~array.max())))
            for array in arrays
        ),
    )
    return buffer.getvalue()


def _deserialize_arrays(value: pa.Scalar) -> list[np.ndarray]:
    return [
        array.astype(np.int64) for array in np.load(BytesIO(value.as_py())).values()
    ]


def _build_shard_tree(rows: pa.Table, leaf_size: int) -> pa.Table:
    return pa.table(
        {
            "shard": rows["lot"][:1],
            "tree": [
                _serialize_arrays(*KDTree.of(*_to_ids_and_matrix(rows), leaf_size))
            ],
        }
    )


def _build_query_block(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["lot"][:1],
            "queries": [
                _serialize_arrays(
                    *_to_ids_and_matrix(rows), np.full(len(rows), NO_SCORE)
                )
            ],
        }
    )


def _update_score_thresholds(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, serialized_queries, tree in zip(
            batch["block"], batch["queries"], batch["tree"]
        ):
            ids, queries, thresholds = _deserialize_arrays(serialized_queries)
            if tree.is_valid:
                thresholds = (
                    KDTree(*_deserialize_arrays(tree))
                    .search(ids, queries, thresholds, k)
                    .scores[:, -1]
                )
            yield pa.record_batch(
                {
                    "block": [block.as_py()],
                    "queries": [_serialize_arrays(ids, queries, thresholds)],
                }
            )


def _search_neighbours(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, serialized_queries in zip(*batch.columns):
            ids, queries, thresholds = _deserialize_arrays(serialized_queries)
            top_k = KDTree(*_deserialize_arrays(tree)).search(
                ids, queries, thresholds, k
            )
            filled = ~top_k.open
            yield pa.record_batch(
                {
                    "query_id": ids[filled.nonzero()[0]],
                    "vec_id": top_k.ids[filled],
                    "score": top_k.scores[filled],
                }
            )
