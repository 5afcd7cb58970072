import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests import brute_force
from tests.llm.made_up import edge_case_rows, prose, table, with_conflicting_columns
from waypost.llm.bk_trees import DISTANCES, BKTree, hamming_links
from waypost.llm.simhash import SimHash
from waypost.operators.joins import BROADCAST_LIMIT_SETTING


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: set[int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return brute_force.components(edges)


def make_clustered_fingerprints() -> list[int]:
    """Generate several random walks that flip 1-4 bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(1), set()
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        for _ in range(15):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    fingerprints |= {
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(400)
    }
    return [fingerprint - 2**63 for fingerprint in sorted(fingerprints)]


def test_bk_tree_is_keyed_by_distance_and_finds_all_neighbours():
    fingerprints = np.array(make_clustered_fingerprints())
    tree = BKTree.of(fingerprints)
    distances = np.bitwise_count((fingerprints[:, None] ^ tree.nodes).view(np.uint64))
    assert (
        sorted(tree.nodes) == sorted(fingerprints) and (np.diff(tree.edges) > 0).all()
    )
    parents, edge_distances = np.divmod(tree.edges, DISTANCES)
    assert (
        np.bitwise_count((tree.nodes[1:] ^ tree.nodes[parents]).view(np.uint64))
        == edge_distances
    ).all()
    for radius in (0, 2, 5):
        matches = sorted(
            pair
            for query_indices, node_indices in tree.within(fingerprints, radius)
            for pair in zip(query_indices, node_indices)
        )
        assert matches == list(zip(*np.nonzero(distances <= radius)))


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_limit"),
    [(2, 2048, "9000000"), (2, 40, "0"), (3, 100, "0")],
)
def test_hamming_link_components_match_brute_force(
    spark, configure, radius, tree_size, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    fingerprints = make_clustered_fingerprints()
    edges = hamming_links(
        table(spark, zip(fingerprints), "fingerprint long"), radius, tree_size
    ).collect()
    assert brute_force.components(edges) == reference_clusters(
        set(fingerprints), radius
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text, fingerprint, cluster) rows: edge cases, a near-duplicate chain and one-third duplicates."""
    words = prose(3000, 2).split()
    near_duplicates = [
        (1000 - step, " ".join(words[12 * step : 2000 + 12 * step]))
        for step in range(60)
    ]
    duplicates = [
        *enumerate(["Made-up COPY of a text", "made-up copy\nof a  text"] * 20, 2000)
    ]
    documents = [
        *edge_case_rows(40_000),
        *near_duplicates,
        *duplicates,
        (None, "made-up copy of a text"),
    ]
    rows = [(*row, reference_fingerprint(row[1])) for row in documents]
    clusters = reference_clusters({row[2] for row in rows}, 2)
    assert len(set(clusters.values())) < len(clusters)
    return [(*row, clusters.get(row[2], row[2])) for row in rows]


def min_id_by_group(corpus: list[tuple]) -> dict[int, int | None]:
    rows_with_id = [row for row in corpus if row[0] is not None]
    return {
        cluster: min(
            (row[0] for row in rows_with_id if row[3] == cluster), default=None
        )
        for *_, cluster in corpus
    }


def test_components_match_brute_force(spark, corpus):
    docs_df = with_conflicting_columns(
        table(spark, [row[:2] for row in corpus]),
        "fingerprint component_id member salt",
    )
    min_ids = min_id_by_group(corpus)
    assert Counter(map(tuple, SimHash().components(docs_df).collect())) == Counter(
        (doc_id, f"{fingerprint:016x}", min_ids[cluster])
        for doc_id, _, fingerprint, cluster in corpus
    )


def test_deduplicate_keeps_one_row_per_cluster(spark, corpus):
    docs_df = with_conflicting_columns(
        table(spark, [row[:2] for row in corpus]), "fingerprint member leads count"
    )
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_id_by_group(corpus).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        SimHash().components(table(spark, [])).collect()
        == SimHash().deduplicate(table(spark, [])).collect()
        == []
    )
