"""Substring deduplication using content-defined chunking.

A gear rolling hash selects chunk boundaries from local content only, so a passage is chunked the same way
regardless of its offset or any text inserted before it. Each chunk is assigned to its first occurrence in the
corpus. Spans of a document that no first occurrence covers are duplicates.

First occurrences are found with a single aggregation by digest, combined map-side before the shuffle. The digest
is never a join key, so even a passage in a third of all documents shuffles only one row per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waypost.llm.arrays import Texts, concat_ranges, mix64, slice_batches
from waypost.llm.frames import unique_column_name
from waypost.operators.joins import broadcast_if_small

# One random number per byte value. Each step shifts the 32-bit hash by two bits, giving a 16-byte window.
GEAR = mix64(np.arange(256)).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_BYTES = 16
LONGEST_WORD_BYTES = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 2) + GEAR[byte]`` at every byte, doubling the window on each pass."""
    hashes = GEAR.take(data)
    window_size = 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << (GEAR_SHIFT * window_size)
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts at the word start with the minimum gear hash in each sliding window of ``max_words`` words.

    Chunks average about half that many words. A chunk shorter than ``digest_bytes`` is hashed together
    with the preceding bytes, so that a common phrase alone never counts as a duplicate.
    """

    max_words: int = 12
    digest_bytes: int = 64

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the sorted chunk boundary offsets, including the start and end of each text."""
        hashes = gear_hashes(texts.data)
        candidates = _candidate_boundaries(texts, hashes)
        text_indices = np.searchsorted(texts.offsets, candidates, side="right") - 1
        has_full_window = candidates - texts.offsets[text_indices] >= GEAR_BYTES
        candidates = candidates[has_full_window]
        text_indices = text_indices[has_full_window]

        sort_keys = hashes[candidates - 1].astype(np.uint64) << 32 | candidates.astype(
            np.uint64
        )
        num_windows = max(len(candidates) - self.max_words + 1, 0)
        min_keys = sort_keys[:num_windows].copy()
        for shift in range(1, self.max_words):
            np.minimum(min_keys, sort_keys[shift : shift + num_windows], out=min_keys)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[
            min_keys[text_indices[:num_windows] == text_indices[self.max_words - 1 :]]
            & 0xFFFFFFFF
        ] = True
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def chunks(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's distinct chunks: ``doc_id``, ``start`` and ``length`` in UTF-8 bytes, and ``digest``.

        A zero-length sentinel chunk with a digest unique to the document marks the end of each text.
        """
        input_df = docs_df.filter("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id) AS doc_id", "binary(text) AS text"
        )
        return input_df.mapInArrow(
            self._chunk, "doc_id long, start int, length int, digest long"
        )

    def _chunk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            boundaries = self.cuts(texts)
            data = texts.data.tobytes()
            starts, stops = boundaries[:-1], boundaries[1:]
            text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
            text_starts = texts.offsets[text_indices]
            digests = _hash_chunks(
                data, np.clip(stops - self.digest_bytes, text_starts, starts), stops
            )
            sentinel_digests = _hash_chunks(
                data, texts.offsets[:-1], texts.offsets[1:]
            ) ^ mix64(doc_ids)
            _, first_indices = np.unique(
                digests ^ mix64(text_indices << 32 | (stops - starts)),
                return_index=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.append(doc_ids[text_indices[first_indices]], doc_ids),
                    "start": np.append(
                        (starts - text_starts)[first_indices], np.diff(texts.offsets)
                    ).astype(np.int32),
                    "length": np.pad(
                        (stops - starts)[first_indices], (0, len(doc_ids))
                    ).astype(np.int32),
                    "digest": np.append(digests[first_indices], sentinel_digests).view(
                        np.int64
                    ),
                }
            )


def _candidate_boundaries(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Return word starts, plus hash-selected character starts in long unspaced runs (e.g. Chinese or encoded data)."""
    starts, stops, _ = texts.words()
    is_long = stops - starts > LONGEST_WORD_BYTES
    inner_offsets = concat_ranges(
        starts[is_long] + LONGEST_WORD_BYTES,
        (stops - starts)[is_long] - LONGEST_WORD_BYTES,
    )
    inner_offsets = inner_offsets[
        (texts.data[inner_offsets] >> 6 != 0b10) & (hashes[inner_offsets - 1] % 5 == 0)
    ]
    return np.insert(starts, np.searchsorted(starts, inner_offsets), inner_offsets)


def _hash_chunks(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())],
        np.uint64,
    )


def repeated_spans(
    docs_df: DataFrame, min_bytes: int = 128, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id`` and duplicate ``spans``, as ``[start, stop)`` byte ranges, for each document that has any.

    A duplicate span is a run of at least ``min_bytes`` whose chunks all occur earlier, either in a document with
    a lower id or in the same document. Shorter runs, such as a licence line, are ignored.
    """
    first_occurrences_df = (
        chunker.chunks(docs_df)
        .groupBy("digest", "length")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("min_by(start, doc_id) AS start"))
    )
    prev_stop = F.lag(F.col("start") + F.col("length"), default=0).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    is_duplicate = F.col("start") - F.col("covered") >= max(min_bytes, 1)
    span = F.struct(F.col("covered").alias("start"), F.col("start").alias("stop"))
    return (
        first_occurrences_df.withColumn("covered", prev_stop)
        .filter(is_duplicate | (F.col("length") == 0))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_duplicate, span))).alias("spans"),
            F.expr("count_if(length = 0) AS ends"),
        )
        .filter("size(spans) > 0 AND ends = 1")
        .drop("ends")
    )


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 128, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping all rows and adding ``removed_spans`` and ``removed_bytes``.

    The first occurrence of a passage is kept. Later occurrences keep only the few words before their first and
    after their last shared chunk boundary. An exact duplicate of at least ``min_bytes`` becomes an empty string.

    Null and empty texts are unchanged, and long texts are processed in full. Rows with a null id are excluded
    from deduplication. Rows with the same id and text count as one document and get the same result. An id with
    several distinct texts is ambiguous, so those texts are unchanged. Other columns are preserved unless their
    name collides with an added column. Empty input returns an empty DataFrame.
    """
    spans_col = unique_column_name(docs_df, "spans")
    spans_df = broadcast_if_small(
        repeated_spans(docs_df, min_bytes, chunker).withColumnRenamed(
            "spans", spans_col
        )
    )
    spans = F.coalesce(spans_col, F.array())
    output_columns = {
        "text": F.when(F.isnull(spans_col), F.col("text")).otherwise(
            _remove_spans(F.col("text"), F.col(spans_col))
        ),
        "removed_spans": spans,
        "removed_bytes": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.stop - span.start,
        ),
    }
    return (
        docs_df.join(spans_df, "doc_id", "left")
        .withColumns(output_columns)
        .drop(spans_col)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_retained_segments(data: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.length(data))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    # Wrap the bytes in a single-element array so the text is cast once instead of once per span.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), extract_retained_segments)[0], ""
    )
