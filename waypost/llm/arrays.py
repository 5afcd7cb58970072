"""Array helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ASCII whitespace bytes used as word delimiters: space, and tab through carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(WHITESPACE))

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

SLICE_ROWS = 1 << 16

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with SplitMix64."""
    mixed = values.astype(np.uint64) + SPLITMIX[0]
    mixed = (mixed ^ (mixed >> 30)) * SPLITMIX[1]
    mixed = (mixed ^ (mixed >> 27)) * SPLITMIX[2]
    return mixed ^ (mixed >> 31)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries into about ``target_bytes`` of ``column`` each, to bound task memory."""
    for batch in batches:
        slice_ids = (
            Texts.of(batch[column]).offsets[:-1] // target_bytes
            + np.arange(len(batch)) // SLICE_ROWS
        )
        _, start_rows, row_counts = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        for start_row, row_count in zip(start_rows, row_counts):
            yield batch.slice(start_row, row_count)
            pa.default_memory_pool().release_unused()


class Spans(NamedTuple):
    """Ordered byte ranges within ``Texts``, with the number of ranges per text."""

    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray


class Texts(NamedTuple):
    """A batch of texts in one contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK) -> Spans:
        """Tokenize each text into maximal runs of bytes for which the lookup table ``word_byte_mask`` is true."""
        in_word = np.pad(word_byte_mask.take(self.data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return Spans(
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.diff(np.searchsorted(starts, self.offsets)),
        )

    def cut(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span into an Arrow array."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.stops]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = stops - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        np.add.at(hashes, span_ids, mix64(tails ^ mix64(offsets)))
        return hashes
