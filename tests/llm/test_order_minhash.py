from collections import Counter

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
from waypost.llm.arrays import SPLITMIX, mix64
from waypost.llm.order_minhash import OrderMinHash


def reference_signature(text: str, minhash: OrderMinHash) -> bytes:
    """Compute the signature naively: per slot, hash the lowest-ranked occurrence-indexed k-mers in text order."""

    def hash64(value: int) -> int:
        return int(mix64(np.array([value], np.uint64))[0])

    code_points = [ord(char) + 1 for char in text] + [0] * (
        minhash.kmer_size + minhash.tuple_size - 1 - len(text)
    )
    occurrences, items = Counter(), []
    for pos in range(len(code_points) - minhash.kmer_size + 1):
        kmer = 0
        for code_point in code_points[pos : pos + minhash.kmer_size]:
            kmer = (kmer + code_point) * int(SPLITMIX[1]) % 2**64
        items.append((pos, kmer, hash64(kmer >> 32 << 32 | occurrences[kmer])))
        occurrences[kmer] += 1
    fingerprint = b""
    for slot in range(minhash.slots):
        multiplier, digest = hash64(slot) | 1, 0
        for _, kmer, _ in sorted(
            sorted(items, key=lambda item: item[2] * multiplier % 2**32)[
                : minhash.tuple_size
            ]
        ):
            digest = hash64(digest ^ kmer)
        fingerprint += (digest % 2**16).to_bytes(2, "little")
    return fingerprint


@pytest.mark.parametrize(
    "method", [OrderMinHash(slots=16), OrderMinHash(kmer_size=2, tuple_size=3, slots=8)]
)
def test_fingerprints_match_reference_on_edge_cases(spark, method):
    rows = edge_case_rows(long_words=4000)
    result = method.with_fingerprints(
        with_conflicting_columns(table(spark, rows), "fingerprint")
    ).collect()
    assert Counter((row.doc_id, bytes(row.fingerprint)) for row in result) == Counter(
        (doc_id, reference_signature(text or "", method)) for doc_id, text in rows
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    minhash = OrderMinHash(slots=512)
    words = prose(600, 1).split()
    unrelated_words = prose(600, 2).upper().split()
    variants = {
        "same": words,
        "tenth": words[:540] + unrelated_words[:60],
        "third": words[:400] + unrelated_words[:200],
        "moved": words[300:] + words[:300],
        "doubled": words + words,
        "other": unrelated_words,
    }
    texts_df = table(
        spark,
        [(name, " ".join(text)) for name, text in variants.items()],
        "name string, text string",
    )
    pairs_df = minhash.with_fingerprints(texts_df).withColumn(
        "original", minhash.fingerprint(F.lit(" ".join(words)))
    )
    scores_df = pairs_df.select(
        F.hex("original").alias("original"),
        "name",
        minhash.likeness("fingerprint", "original"),
    )
    similarity = dict(row[1:] for row in scores_df.collect())
    assert (
        1
        == similarity["same"]
        > similarity["tenth"]
        > similarity["third"]
        > 0.1
        > similarity["other"]
    )
    assert similarity["moved"] == pytest.approx(0.5, abs=0.1) and similarity[
        "doubled"
    ] == pytest.approx(0.25, abs=0.1)


def test_suffix_of_very_long_text_affects_fingerprint(spark):
    prefix = prose(100_000, 3)
    result_df = OrderMinHash().with_fingerprints(
        table(spark, [(1, prefix + prose(30_000, 4)), (2, prefix + "y" * 200_000)])
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and len({bytes(row.fingerprint) for row in result_df.collect()}) == 2
    )


def test_handles_empty_input(spark):
    assert OrderMinHash().with_fingerprints(table(spark, [])).collect() == []
