"""Lossless SentencePiece tokenisation with subword sampling.

The model file supplies the pieces and their scores, and is read only on the driver. Text is not normalised.
Out-of-vocabulary characters are encoded with byte fallback, as is any literal space marker U+2581 in the input.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waypost.llm.arrays import Texts, slice_batches
from waypost.llm.piece_lattice import LatticeSampler, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a byte-fallback model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are already log probabilities. BPE scores only give the merge order, so their ranks
    are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=model_path or str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte_value:02X}>") for byte_value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "A model without byte fallback cannot encode every text losslessly"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]

    pieces = [b""] * len(model)
    for piece_id in normal_ids:
        pieces[piece_id] = (
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        )
    for byte_value, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte_value])

    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    if (scores == np.round(scores)).all():
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(ranks * (1 / ranks).sum())
    log_weights = np.full(len(model), scores.min())
    log_weights[normal_ids] = scores
    return Vocabulary(pieces, log_weights, normal_ids, np.array(byte_ids))


class PieceCodec:
    """Encodes and decodes text. ``alpha=0`` samples segmentations uniformly; higher values favour the most likely."""

    def __init__(self, vocabulary: Vocabulary, alpha: float = 0.2):
        self.sampler = LatticeSampler(vocabulary, alpha)
        self.pieces = pa.array(vocabulary.pieces, pa.large_binary())

    def encode(self, docs_df: DataFrame, seed: int = 0) -> DataFrame:
        """Tokenise each row and return ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

        Sampling depends only on ``seed``, ``doc_id`` and ``text``, so it is stable across retries and repartitioning.
        Duplicate rows get the same ids, as do identical texts with a null ``doc_id``. Null text gives null ids, empty
        text gives an empty array, and long text is not truncated. No other columns are read, and there is no shuffle.
        Empty input gives an empty result.
        """
        seeded_df = docs_df.selectExpr(
            "bigint(doc_id) AS doc_id",
            "text",
            f"xxhash64(bigint(doc_id), {seed}L) AS seed",
        )
        return seeded_df.mapInArrow(
            self._encode,
            "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
        )

    def decode(self, piece_ids: str | Column) -> Column:
        """Decode a column of piece ids to text. Null arrays stay null. Null, special and unknown ids are skipped."""

        @F.arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists).cast(pa.binary())

        return decode_pieces(piece_ids).cast("string")

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            # Prepend a space to each non-empty text so that its first word is tokenised like any other.
            starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            offset_shifts = np.searchsorted(starts, texts.offsets)
            prefixed_texts = Texts(
                np.insert(texts.data, starts, ord(" ")), texts.offsets + offset_shifts
            )
            ids, offsets = self.sampler.sample(prefixed_texts, batch["seed"].to_numpy())
            id_lists = pa.ListArray.from_arrays(
                offsets, ids, mask=batch["text"].is_null()
            )
            lossless = pc.equal(self._decode(id_lists), texts.to_arrow()).fill_null(
                True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": id_lists,
                    "n_pieces": np.diff(offsets),
                    "lossless": lossless,
                }
            )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        pieces = Texts.of(
            self.pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self.pieces))))
        )
        joined = Texts(pieces.data, pieces.offsets[np.append(0, offsets)]).to_arrow()
        texts = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )
        return pc.if_else(id_lists.is_valid(), texts, None)
