import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.made_up import (
    edge_case_rows,
    get_executed_plan,
    prose,
    table,
    with_conflicting_columns,
)
from waypost.llm import piece_lattice
from waypost.llm.arrays import Texts
from waypost.llm.sentence_pieces import DEFAULT_MODEL, PieceCodec, load_vocabulary

SHARPNESS = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary, SHARPNESS)


def enumerate_segmentations(
    text: str, piece_to_id: dict[bytes, int], byte_ids: np.ndarray
) -> list[tuple[int, ...]]:
    """Return every segmentation of ``text`` as a tuple of piece IDs."""
    if not text:
        return [()]
    prefixes = [
        ((piece_to_id[piece],), length)
        for length in range(1, len(text) + 1)
        if (piece := text[:length].encode()) in piece_to_id
    ]
    if text[0].encode() not in piece_to_id:
        prefixes.append((tuple(byte_ids[list(text[0].encode())]), 1))
    return [
        prefix + suffix
        for prefix, length in prefixes
        for suffix in enumerate_segmentations(text[length:], piece_to_id, byte_ids)
    ]


@pytest.mark.parametrize("text", ["there", "in   in", "é𐍈\nto"])
def test_samples_follow_the_exact_distribution(vocabulary, codec, text):
    piece_to_id = {
        vocabulary.pieces[piece_id]: piece_id for piece_id in vocabulary.ordinary
    }
    segmentations = enumerate_segmentations(
        " " + text, piece_to_id, vocabulary.byte_ids
    )
    weights = {
        segmentation: math.exp(
            SHARPNESS * vocabulary.log_weights[list(segmentation)].sum()
        )
        for segmentation in segmentations
    }
    num_samples = 40_000
    piece_ids, offsets = codec.sampler.sample(
        Texts.of(pa.array([" " + text] * num_samples)), np.arange(num_samples)
    )
    observed = Counter(map(tuple, np.split(piece_ids, offsets[1:-1])))
    assert len(observed) > 1 and observed.keys() <= weights.keys()
    for segmentation, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 4.5 * math.sqrt(expected) + 2


def test_per_span_sampling_matches_batched_sampling(codec, monkeypatch):
    texts = Texts.of(pa.array([prose(200, 1), prose(30, 2).replace(" ", "")]))
    batched_ids, _ = codec.sampler.sample(texts, np.arange(2))
    monkeypatch.setattr(piece_lattice, "LONG_STRETCH_BYTES", 0)
    assert codec.sampler.sample(texts, np.arange(2))[0].tolist() == batched_ids.tolist()


@given(st.lists(st.text() | st.binary(), max_size=5))
@settings(deadline=None, database=None)
def test_arbitrary_bytes_round_trip(vocabulary, codec, values):
    values = [value.encode() if isinstance(value, str) else value for value in values]
    piece_ids, offsets = codec.sampler.sample(
        Texts.of(pa.array(values, pa.binary())), np.arange(len(values))
    )
    assert [
        b"".join(vocabulary.pieces[piece_id] for piece_id in piece_ids[start:end])
        for start, end in zip(offsets, offsets[1:])
    ] == values


def test_edge_cases_round_trip_with_codec_and_sentencepiece(spark, codec):
    rows = [*edge_case_rows(), (1, "<s> <0x41> </s>"), (2, "a" * 300_000), (3, " ")]
    encoded_df = codec.encode(
        with_conflicting_columns(table(spark, rows), "seed piece_ids lossless")
    )
    result = encoded_df.withColumn("text", codec.decode("piece_ids")).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        rows
    ) and "Exchange" not in get_executed_plan(encoded_df)
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )
    for row in result:
        assert (
            row.lossless
            and row.n_pieces == len(row.piece_ids or [])
            and bool(row.text) == bool(row.piece_ids)
        )
        assert (
            reference_tokenizer.decode(row.piece_ids) if row.text else row.text
        ) == row.text
    assert len({tuple(row.piece_ids) for row in result if row.doc_id == 500}) == 1


def test_sampling_depends_only_on_doc_id_and_seed(spark, codec):
    rows = [(doc_id, prose(50, doc_id % 2)) for doc_id in range(30)]
    shuffled_df = table(spark, rows[::-1]).repartition(7)
    baseline, repartitioned, reseeded = (
        {
            row.doc_id: tuple(row.piece_ids)
            for row in codec.encode(docs_df, seed).collect()
        }
        for docs_df, seed in [
            (table(spark, rows), 0),
            (shuffled_df, 0),
            (shuffled_df, 1),
        ]
    )
    assert (
        baseline == repartitioned
        and len({*baseline.values(), *reseeded.values()}) == 60
    )


def test_handles_special_ids_invalid_ids_and_empty_input(spark, vocabulary, codec):
    ids_df = table(
        spark,
        [([1, None, int(vocabulary.byte_ids[65]), -5, 10**6, 2],)],
        "ids array<int>",
    )
    assert ids_df.select(codec.decode("ids")).first()[0] == "A"
    assert codec.encode(table(spark, [])).collect() == []
