"""Exact sampling from the lattice of subword segmentations, using forward filtering and backward sampling.

The forward pass sums the weights of all segmentations ending at each position. The backward pass starts at the
end and samples each piece in proportion to its weight times the forward sum at its start. The probability of a
segmentation is therefore proportional to the product of its piece weights (Kudo, 2018).

Texts are split into spans at boundaries that no piece can cross, mostly spaces. The forward pass runs once per
distinct span in a batch, and sampling is vectorised across all occurrences. Long spans are rare and would leave
the arrays nearly empty for many iterations, so they go through the same two passes one at a time.
"""

from math import exp, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd

from waypost.llm.arrays import Texts, run_offsets, run_indices, concat_ranges, mix64

NO_PIECE = -1
LONG_STRETCH_BYTES = 256


class Vocabulary(NamedTuple):
    """The bytes and log weight of each piece, indexed by id.

    Only ``ordinary`` pieces are matched against text. A character without its own piece can also be
    encoded through byte fallback, using ``byte_ids``, which maps each byte value to a piece id.
    """

    pieces: list[bytes]
    log_weights: np.ndarray
    ordinary: list[int]
    byte_ids: np.ndarray


class LatticeSampler:
    """Samples segmentations, with all weights raised to the power ``alpha`` (the inverse temperature)."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        ids = {
            vocabulary.pieces[piece_id]: piece_id for piece_id in vocabulary.ordinary
        }
        self.byte_ids = vocabulary.byte_ids
        self.weights = vocabulary.log_weights * alpha
        self.sizes = np.array([len(piece) for piece in vocabulary.pieces])

        # Build a trie. Each transition is keyed by 256 * node + byte, and its index in ``steps`` is the child node.
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted({p[: n + 1] for p in ids for n in range(len(p))})
            )
        }
        self.steps = pd.Index(
            [256 * nodes.get(prefix[:-1], -1) + prefix[-1] for prefix in nodes],
            dtype="int64",
        )
        self.node_pieces = np.array(
            [ids.get(prefix, NO_PIECE) for prefix in nodes], np.int64
        )

        # Suffix links: following ``shorter`` from the longest match visits every piece that ends at that position.
        self.shorter = np.full(len(self.sizes), NO_PIECE)
        self.crossable = np.zeros((256, 256), bool)
        self.crossable[:, 0x80:0xC0] = True
        for piece, piece_id in ids.items():
            self.crossable[list(piece[:-1]), list(piece[1:])] = True
            fallback_id = (
                NO_PIECE if len(piece.decode()) == 1 else self.byte_ids[piece[-1]]
            )
            self.shorter[piece_id] = next(
                (ids[piece[n:]] for n in range(1, len(piece)) if piece[n:] in ids),
                fallback_id,
            )

    def sample(self, texts: Texts, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened piece ids and per-text offsets. Each sample depends only on its text and seed."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self.crossable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        first_span_indices = np.searchsorted(boundaries, texts.offsets)
        text_indices = run_indices(np.diff(first_span_indices))

        encoded = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        unique_spans = Texts.of(encoded.dictionary)
        span_codes = encoded.indices.to_numpy()
        lengths = np.diff(unique_spans.offsets)
        # Each span has one lattice position before its first byte and one after each byte.
        starts = run_offsets(lengths + 1)[:-1]
        longest_ids = self._longest_pieces(unique_spans, starts)
        rng_keys = mix64(seeds)[text_indices] + (
            boundaries[:-1] - texts.offsets[text_indices]
        ).astype(np.uint64)

        is_short = lengths <= LONG_STRETCH_BYTES
        ends = (starts + lengths)[span_codes]
        log_sums = self._filter_forward(
            longest_ids, starts[is_short], lengths[is_short]
        )
        backward_steps = self._sample_backward(
            longest_ids, log_sums, np.flatnonzero(is_short[span_codes]), ends, rng_keys
        )
        long_span_samples = {
            span_idx: self._sample_alone(
                longest_ids[starts[span_codes[span_idx]] : ends[span_idx] + 1],
                rng_keys[span_idx],
            )
            for span_idx in np.flatnonzero(~is_short[span_codes])
        }
        ids, offsets = _collect_ids_in_text_order(
            backward_steps, long_span_samples, len(span_codes)
        )
        return ids, offsets[first_span_indices]

    def _longest_pieces(self, spans: Texts, starts: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each position."""
        positions = concat_ranges(starts + 1, np.diff(spans.offsets))
        # Span starts hold a sentinel whose key is never in the trie, so matches cannot cross span boundaries.
        byte_values = np.full(
            len(positions) + len(starts) + 1, 256 * (len(self.steps) + 1)
        )
        byte_values[positions] = spans.data
        longest_ids = np.full(len(byte_values), NO_PIECE)
        longest_ids[positions] = self.byte_ids[spans.data]
        nodes = np.full(len(positions), -1)
        while len(positions):
            nodes = self.steps.get_indexer(256 * nodes + byte_values[positions])
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active]
            nodes = nodes[active]
            pieces = self.node_pieces[nodes]
            matched = np.flatnonzero(pieces != NO_PIECE)
            longest_ids[positions[matched]] = pieces[matched]
            positions += 1
        return longest_ids

    def _filter_forward(
        self, longest_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the log of the total weight of all paths from the start of its span."""
        log_sums = np.zeros(len(longest_ids))
        frontier, remaining = starts + 1, lengths
        while len(frontier):
            ends, pieces = frontier, longest_ids[frontier]
            log_sums[ends] = log_sums[ends - self.sizes[pieces]] + self.weights[pieces]
            while len(
                with_suffix := np.flatnonzero(
                    (pieces := self.shorter[pieces]) != NO_PIECE
                )
            ):
                ends = ends[with_suffix]
                pieces = pieces[with_suffix]
                log_sums[ends] = np.logaddexp(
                    log_sums[ends],
                    log_sums[ends - self.sizes[pieces]] + self.weights[pieces],
                )
            active = np.flatnonzero(remaining > 1)
            frontier = frontier[active] + 1
            remaining = remaining[active] - 1
        return log_sums

    def _sample_backward(
        self,
        longest_ids: np.ndarray,
        log_sums: np.ndarray,
        span_indices: np.ndarray,
        ends: np.ndarray,
        rng_keys: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sample each span from end to start. Return the active span indices and their piece ids for each step."""
        positions, steps = ends[span_indices], []
        while len(span_indices):
            pieces = self._draw(
                longest_ids[positions],
                log_sums,
                positions,
                _uniform_from_keys(rng_keys[span_indices] + len(steps)),
            )
            steps.append((span_indices, pieces))
            positions = positions - self.sizes[pieces]
            active = np.flatnonzero(longest_ids[positions] != NO_PIECE)
            span_indices = span_indices[active]
            positions = positions[active]
        return steps

    def _draw(
        self,
        selected: np.ndarray,
        log_sums: np.ndarray,
        positions: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Select one piece per position by inverse transform sampling, trying candidates from longest to shortest."""
        pending = np.flatnonzero(self.shorter[selected] != NO_PIECE)
        while len(pending):
            ends = positions[pending]
            pieces = selected[pending]
            residuals = uniforms[pending] - np.exp(
                log_sums[ends - self.sizes[pieces]]
                + self.weights[pieces]
                - log_sums[ends]
            )
            skipped = np.flatnonzero(residuals >= 0)
            pending = pending[skipped]
            pieces = self.shorter[pieces[skipped]]
            selected[pending], uniforms[pending] = pieces, residuals[skipped]
            pending = pending[self.shorter[pieces] != NO_PIECE]
        return selected

    def _sample_alone(self, longest_ids: np.ndarray, rng_key: np.uint64) -> list[int]:
        """Run forward filtering and backward sampling on a single span."""
        uniforms = _uniform_from_keys(
            rng_key + np.arange(len(longest_ids), dtype=np.uint64)
        ).data
        longest_ids = longest_ids.data
        sizes = self.sizes.data
        weights = self.weights.data
        suffix_links = self.shorter.data
        log_sums = [0.0]
        for piece in longest_ids[1:]:
            log_total = log_sums[-sizes[piece]] + weights[piece]
            while (piece := suffix_links[piece]) != NO_PIECE:
                log_term = log_sums[-sizes[piece]] + weights[piece]
                log_total = max(log_total, log_term) + log1p(
                    exp(-abs(log_total - log_term))
                )
            log_sums.append(log_total)
        position, pieces = len(longest_ids) - 1, []
        while position:
            piece = longest_ids[position]
            residual = uniforms[len(pieces)]
            while suffix_links[piece] != NO_PIECE:
                residual -= exp(
                    log_sums[position - sizes[piece]]
                    + weights[piece]
                    - log_sums[position]
                )
                if residual < 0:
                    break
                piece = suffix_links[piece]
            pieces.append(piece)
            position -= sizes[piece]
        return pieces[::-1]


def _uniform_from_keys(rng_keys: np.ndarray) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1)."""
    return (mix64(rng_keys) >> 11).view(np.int64) * 2.0**-53


def _collect_ids_in_text_order(
    backward_steps: list[tuple[np.ndarray, np.ndarray]],
    long_span_samples: dict[int, list[int]],
    n_spans: int,
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(n_spans, np.int64)
    for step, (span_indices, _) in enumerate(backward_steps, 1):
        counts[span_indices] = step
    counts[list(long_span_samples)] = list(map(len, long_span_samples.values()))
    offsets = run_offsets(counts)
    ids = np.empty(offsets[-1], np.int32)
    for step, (span_indices, pieces) in enumerate(backward_steps, 1):
        ids[offsets[span_indices + 1] - step] = pieces
    for span_idx, pieces in long_span_samples.items():
        ids[offsets[span_idx] : offsets[span_idx + 1]] = pieces
    return ids, offsets
