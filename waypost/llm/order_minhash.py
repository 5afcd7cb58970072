"""Order MinHash fingerprints, based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

A k-mer is a sequence of k code points. Repeated k-mers within a text are made unique by their occurrence number.
Each fingerprint slot ranks the k-mers with a different hash function, selects the lowest few, restores their
text order and hashes the resulting tuple. Two texts match in a slot if they share those k-mers in the same
order. Unlike plain MinHash, this is sensitive to reordered or repeated text.
"""

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import SPLITMIX, mix64
from waypost.llm.frames import sanitize_utf8

SLOT_BYTES = 2
# Rank k-mers in blocks of at most this size to bound memory usage on long texts.
BLOCK_ITEMS = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashed tuples, each with ``tuple_size`` k-mers of ``kmer_size`` code points.

    Null is treated as an empty string. A text too short for one tuple is padded, so it matches only itself.
    Long texts are not truncated. Ties in rank go to the earlier k-mer. A fingerprint depends only on its text.
    """

    kmer_size: int = 5
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_size, self.tuple_size, self.slots) < 1:
            raise ValueError(f"All sizes must be positive: {self}")

    def fingerprint(self, text_col: str | Column) -> Column:
        """Return the binary fingerprint of a text column."""

        @F.arrow_udf("binary")
        def order_minhash(texts: pa.Array) -> pa.Array:
            multipliers = (
                mix64(np.arange(self.slots) + self.seed * self.slots).astype(np.uint32)[
                    :, None
                ]
                | 1
            )
            return pa.array(
                (self._signature(text.as_py(), multipliers) for text in texts),
                pa.binary(),
            )

        return order_minhash(sanitize_utf8(text_col))

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, from 0 to 1."""
        slot_starts = F.sequence(
            F.lit(1), F.lit(self.slots * SLOT_BYTES), F.lit(SLOT_BYTES)
        )

        def find_matching_slots(pair: Column) -> Column:
            return F.filter(
                slot_starts,
                lambda pos: eq(
                    *(F.substring(pair[i], pos, SLOT_BYTES) for i in (0, 1))
                ),
            )

        # Pass the fingerprints as arguments: inside a lambda, Spark resolves names to aliases in the same select first.
        return (
            F.size(F.transform(F.array(F.array(left, right)), find_matching_slots)[0])
            / self.slots
        )

    def with_fingerprints(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` of ``text`` to every row, including duplicates, without a shuffle.

        An existing ``fingerprint`` column is replaced and all others are preserved. Empty input gives an empty result.
        """
        return docs_df.withColumn("fingerprint", self.fingerprint("text"))

    def _signature(self, text: str, multipliers: np.ndarray) -> bytes:
        kmers = self._kmers(text)
        positions = np.sort(
            self._lowest(_hash_kmer_occurrences(kmers), multipliers), axis=1
        )
        tuple_hashes = np.zeros(self.slots, np.uint64)
        for selected_kmers in kmers[positions].T:
            tuple_hashes = mix64(tuple_hashes ^ selected_kmers)
        return tuple_hashes.astype(f"<u{SLOT_BYTES}").tobytes()

    def _kmers(self, text: str) -> np.ndarray:
        """Return the hash of the k-mer at each position."""
        code_points = np.zeros(
            max(len(text), self.kmer_size + self.tuple_size - 1), np.uint64
        )
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        kmers = np.zeros(len(code_points) - self.kmer_size + 1, np.uint64)
        for offset in range(self.kmer_size):
            kmers += code_points[offset : offset + len(kmers)]
            kmers *= SPLITMIX[1]
        return kmers

    def _lowest(self, hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_size`` lowest hashes per slot, after applying its odd multiplier."""
        if len(hashes) <= max(BLOCK_ITEMS, 2 * self.tuple_size):
            ranks = multipliers * hashes
            slot_indices = np.arange(self.slots)
            positions = np.empty((self.slots, self.tuple_size), np.int64)
            for i in range(self.tuple_size):
                positions[:, i] = ranks.argmin(axis=1)
                ranks[slot_indices, positions[:, i]] = 0xFFFFFFFF
            return positions
        mid = len(hashes) // 2
        candidates = np.hstack(
            [
                self._lowest(hashes[:mid], multipliers),
                mid + self._lowest(hashes[mid:], multipliers),
            ]
        )
        order = np.argsort(multipliers * hashes[candidates], axis=1, kind="stable")
        return np.take_along_axis(candidates, order[:, : self.tuple_size], axis=1)


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    position_bits = len(kmers).bit_length()
    sorted_keys = np.sort(kmers >> position_bits << position_bits | positions)
    kmer_ids = sorted_keys >> position_bits
    group_starts = positions.copy()
    group_starts[1:] *= kmer_ids[1:] != kmer_ids[:-1]
    occurrences = positions - np.maximum.accumulate(group_starts)
    hashes = np.empty(len(kmers), np.uint32)
    hashes[(sorted_keys & (1 << position_bits) - 1).view(np.int64)] = mix64(
        sorted_keys >> 32 << 32 | occurrences
    )
    return hashes
