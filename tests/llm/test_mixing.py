from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    edge_case_rows,
    get_executed_plan,
    prose,
    table,
    with_conflicting_columns,
)
from waypost.llm.mixing import (
    CorpusMix,
    MixConfig,
    cycling_weights,
    named_weights,
    permute_index,
)

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(cycling_weights([5, 2, 1]), block_tokens=16, shard_blocks=50)
# A full-width letter sorts before an emoji by code point, but after it in UTF-16.
SHARES = {"a": 2, "B": 60, "c": 10, "ｄ": 25, "😀": 1, None: 12}
ROWS = [
    (doc_id, prose(doc_id * 7 % 90, doc_id), source)
    for doc_id, source in enumerate(
        source for source, count in SHARES.items() for _ in range(2 * count)
    )
]


def reference_source_targets(sizes: dict, weight_cycle: list[int]) -> dict:
    """Allocate tokens by weight, capping each source at three times its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: weight_cycle[index % len(weight_cycle)]
        for index, name in enumerate(names)
    }, {}
    while weights:
        tokens_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if tokens_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: tokens_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(rows: list[tuple], usage: list) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_source_targets(sizes, [5, 2, 1])
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    for row in usage:
        sampled_tokens[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = targets[row.source] // max(sizes[row.source], 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_sources_meet_targets_regardless_of_partitioning(spark, configure):
    usage_df = CorpusMix(table(spark, ROWS, SOURCE_TEXT_SCHEMA), RECIPE).usage()
    rows = usage_df.collect()
    assert_meets_targets(ROWS, rows)
    assert not any(
        operator in get_executed_plan(usage_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert set(
        CorpusMix(table(spark, ROWS[::-1], SOURCE_TEXT_SCHEMA).repartition(5), RECIPE)
        .usage()
        .collect()
    ) == set(rows)


def test_blocks_are_packed_and_match_output_documents(spark):
    mix = CorpusMix(table(spark, ROWS, SOURCE_TEXT_SCHEMA), RECIPE)
    blocks, word_counts = defaultdict(list), Counter()
    for span in mix.blocks().collect():
        blocks[span.shard, span.slot] += range(
            span.position, span.position + span.stop - span.start
        )
        word_counts.update(
            (span.doc_id, word)
            for word in ROWS[span.doc_id][1].split()[span.start : span.stop]
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 16
        for offsets in blocks.values()
    )
    assert sum(len(offsets) < 16 for offsets in blocks.values()) <= 3 * len(SHARES)
    documents = mix.documents().collect()
    assert (
        Counter((row.doc_id, word) for row in documents for word in row.text.split())
        == word_counts
    )
    assert all(
        row.text in ROWS[row.doc_id][1] and row.source == ROWS[row.doc_id][2]
        for row in documents
    )


def test_shard_counts_match_multinomial_mean_and_variance(spark):
    rows = [
        (1, prose(30_000, 1), "web"),
        (2, prose(30_000, 2), "books"),
        (3, prose(20_000, 3), "unwanted"),
    ]
    config = MixConfig(
        named_weights({"web": 3, "books": 1}),
        share=0.25,
        block_tokens=1,
        shard_blocks=100,
    )
    block_counts = (
        CorpusMix(table(spark, rows, SOURCE_TEXT_SCHEMA), config)
        .blocks()
        .groupBy("source", "shard")
        .count()
        .collect()
    )
    totals = Counter()
    for source, _, count in block_counts:
        totals[source] += count
    assert totals == {"web": 15_000, "books": 5000}
    counts = [
        count
        for source, shard, count in block_counts
        if source == "books" and shard < 180
    ]
    assert np.mean(counts) == pytest.approx(25, abs=1) and np.var(
        counts
    ) == pytest.approx(18.75, rel=0.3)


def test_permutations_are_bijective_and_differ_by_key(spark):
    for size in (1, 2, 97, 1024):
        permuted = (
            spark.range(size)
            .select(
                *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
            )
            .collect()
        )
        first, second = np.array(permuted).T
        assert sorted(first) == sorted(second) == list(range(size))
    assert np.abs(np.corrcoef([np.arange(size), first, second]) - np.eye(3)).max() < 0.1


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, ("x", None)[(doc_id or 0) % 2])
        for doc_id, text in edge_case_rows()
    ] + [(7, None, "a blank")]
    docs = with_conflicting_columns(
        table(spark, rows, SOURCE_TEXT_SCHEMA),
        "key spans size number offset taken target block",
    )
    mix = CorpusMix(docs, MixConfig(cycling_weights([5, 2, 1])))
    usage = mix.usage().collect()
    assert_meets_targets(rows, usage)
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert sum(len(row.text.encode().split()) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_corpus_yields_no_documents(spark, rows):
    mix = CorpusMix(table(spark, rows, SOURCE_TEXT_SCHEMA), RECIPE)
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []
