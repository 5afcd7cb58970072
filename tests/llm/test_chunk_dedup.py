import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.made_up import edge_case_rows, prose, table, with_conflicting_columns
from waypost.llm.arrays import Texts
from waypost.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    Chunker,
    gear_hashes,
    remove_repeats,
)


def get_chunk_boundaries(*texts: str) -> list[int]:
    return Chunker().cuts(Texts.of(pa.array(texts))).tolist()


def reference_dedup(
    rows: list[tuple[int, str]], min_bytes: int = 128
) -> dict[int, str]:
    """Deduplicate sequentially in id order, removing runs of previously seen chunks of at least ``min_bytes``."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        raw = text.encode()
        boundaries = get_chunk_boundaries(text)
        output = b""
        duplicate_run = b""
        for start, stop in zip(boundaries, boundaries[1:]):
            key = (raw[min(max(stop - 64, 0), start) : stop], stop - start)
            if key in seen:
                duplicate_run += raw[start:stop]
            else:
                output = (
                    output
                    + duplicate_run * (len(duplicate_run) < min_bytes)
                    + raw[start:stop]
                )
                duplicate_run = b""
            seen.add(key)
        results[doc_id] = (
            output + duplicate_run * (len(duplicate_run) < min_bytes)
        ).decode()
    return results


def test_gear_hashes_match_rolling_hash():
    data = np.frombuffer(prose(50, 1).encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunk_boundaries_are_stable_under_insertions_and_batching():
    text = prose(400, 2)
    boundaries = get_chunk_boundaries(text)
    size = len(text.encode())
    assert [
        pos - 9 for pos in get_chunk_boundaries("inserted " + text) if pos > 209
    ] == [pos for pos in boundaries if pos > 200]
    assert [
        pos - 7
        for pos in get_chunk_boundaries("another", text, "", "and one more")
        if 7 <= pos <= size + 7
    ] == boundaries


def test_dedup_matches_sequential_reference(spark):
    rng = random.Random(3)
    passages = [prose(num_words, num_words) for num_words in (15, 30, 51, 80, 200)]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([*passages, *(prose(30, 1000 * doc_id + i),) * 3])
                for i in range(4)
            ),
        )
        for doc_id in rng.sample(range(1, 1000), 120)
    ]
    result = remove_repeats(table(spark, rows).repartition(5)).collect()
    assert {row.doc_id: row.text for row in result} == reference_dedup(rows)
    assert all(
        len(row.text.encode()) + row.removed_bytes
        == len(dict(rows)[row.doc_id].encode())
        for row in result
    )


def test_removes_duplicate_51_word_passages_and_preserves_other_text(spark):
    boilerplate = "Licensed under a made-up licence, version two."
    originals = [
        (
            n,
            f"{prose(40, n)} {prose(51, 5000 + n)} {prose(40, 1000 + n)}\n{boilerplate}",
        )
        for n in range(150)
    ]
    duplicates = [
        (200 + n, f"{prose(n, 2000 + n)}\n{prose(51, 5000 + n)}\n{prose(25, 3000 + n)}")
        for n in range(150)
    ]
    texts = dict(
        remove_repeats(table(spark, originals + duplicates))
        .select("doc_id", "text")
        .collect()
    )
    assert all(texts[doc_id] == text for doc_id, text in originals)
    for n in range(150):
        assert " ".join(prose(51, 5000 + n).split()[20:35]) not in texts[200 + n]
        assert texts[200 + n].startswith(prose(n, 2000 + n)) and texts[
            200 + n
        ].endswith(prose(25, 3000 + n))


def test_text_without_spaces_is_split_on_character_boundaries(spark):
    rng = random.Random(4)
    prefix, shared, suffix = (
        "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(400)) for _ in range(3)
    )
    docs = table(spark, [(1, shared), (2, prefix + shared + suffix)])
    texts = dict(remove_repeats(docs).select("doc_id", "text").collect())
    assert (
        texts[1] == shared
        and texts[2].startswith(prefix)
        and texts[2].endswith(suffix)
        and len(texts[2]) < 1000
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    passage = prose(100, 5)
    unchanged_rows = [
        *edge_case_rows(),
        (1, passage),
        (None, passage),
        (3, f"one {passage}"),
        (3, f"other {passage}"),
    ]
    docs = with_conflicting_columns(
        table(spark, unchanged_rows + [(2, passage)] * 2),
        "spans SPANS_ digest start removed_bytes",
    )
    result_df = remove_repeats(docs)
    assert set(result_df.columns) == {*docs.columns, "removed_spans"}
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        unchanged_rows + [(2, "")] * 2
    )
    assert {row.spans for row in rows} == {"extra"}
    assert remove_repeats(table(spark, [])).collect() == []
