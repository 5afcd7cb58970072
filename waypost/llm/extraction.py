"""Extract the main content of web pages by classifying text blocks with a bidirectional LSTM.

A block's feature vector holds its tag path, a hashed bag of words and a few shape features. The network processes
the whole page in both directions, so each prediction uses all preceding and following blocks as context.

Training needs no manual labels. Weak labels are derived from landmarks such as ``article`` and ``nav``. Page text
also fills synthetic layouts, some without landmarks, so that the network generalizes to pages that lack them.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import Texts, run_offsets, run_indices, slice_batches
from waypost.llm.bilstm import BiLSTM
from waypost.llm.frames import bounded_sample, sanitize_utf8
from waypost.llm.html_blocks import CONTENT, FURNITURE, PATH_BITS, Block, split_blocks
from waypost.llm.optimisers import Adam
from waypost.llm.page_layouts import generate_labelled_page

WORD_BUCKETS = 32
SHAPE_FEATURES = 6
FEATURE_DIM = PATH_BITS + WORD_BUCKETS + SHAPE_FEATURES
HIDDEN_SIZE = 16
# Landmark bits are far more predictive than the hashed bits, so they get a higher weight.
PATH_WEIGHTS = np.array(
    [3 if 1 << bit in (CONTENT, FURNITURE) else 0.5 for bit in range(PATH_BITS)],
    np.float32,
)

TRAINING_STEPS = 400
PAGES_PER_STEP = 24
LEARNING_RATE = 0.02
# Larger pages are excluded from training to bound the sample's size in bytes. Inference still covers them.
TRAINING_PAGE_BYTES = 200_000
LAYOUT_WORDS = 200_000


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature vector per block: path bits, normalized hashed word counts and shape features."""
    texts = Texts.of(pa.array([block.text for block in blocks], pa.large_string()))
    starts, stops, word_counts = texts.words()
    buckets = run_indices(word_counts) * WORD_BUCKETS + (
        texts.hashes(starts, stops) % WORD_BUCKETS
    ).view(np.int64)
    bucket_counts = np.bincount(buckets, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    path_bits = np.unpackbits(
        np.array([block.path for block in blocks], "<u8").view(np.uint8),
        bitorder="little",
    )
    shape_features = [
        np.log1p(word_counts) / 4,
        1 / word_counts,
        np.array([block.linked for block in blocks]),
        np.log1p([block.up for block in blocks]),
        np.log1p([block.down for block in blocks]),
        np.isin(texts.data[texts.offsets[1:] - 1], list(b".!?")),
    ]
    features = [
        path_bits.reshape(-1, PATH_BITS) * PATH_WEIGHTS,
        bucket_counts / word_counts[:, None],
        np.column_stack(shape_features),
    ]
    return np.hstack(features, dtype=np.float32)


class BlockLabeller(NamedTuple):
    """A trained model that labels text blocks as main content or boilerplate."""

    network: BiLSTM

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return each page's predicted main-content blocks, joined by spaces."""
        page_blocks = [split_blocks(html) for html in pages]
        lengths = np.array([len(blocks) for blocks in page_blocks], np.int64)
        is_content = (
            self.network.logits(
                block_vectors([block for blocks in page_blocks for block in blocks]),
                lengths,
            )
            > 0
        )
        return [
            " ".join(block.text for block in compress(blocks, is_content[start:]))
            for blocks, start in zip(page_blocks, run_offsets(lengths))
        ]

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Extract the main content of ``html``, returning ``page_id``, ``url``, ``text`` and its length ``n_chars``.

        Null or empty pages and pages without main content yield an empty string. Long pages are processed in full.
        Blocks with a probability of exactly 0.5 are dropped. Every input row produces an output row, including
        duplicates and rows with other nulls. No other column is read and there is no shuffle. Empty input returns
        an empty DataFrame.
        """
        input_df = pages_df.select(
            "page_id", "url", sanitize_utf8("html").alias("text")
        )
        return input_df.mapInArrow(self._extract, input_df.schema).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    def _extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = pa.array(
                self.main_texts(batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.drop_columns("text").append_column("text", texts)


def train_labeller(
    pages_df: DataFrame, max_pages: int = 300, layouts: int = 1000, seed: int = 0
) -> BlockLabeller:
    """Train on up to ``max_pages`` sampled pages plus ``layouts`` synthetic pages generated from their text."""
    sample_df = bounded_sample(
        pages_df.select("page_id", sanitize_utf8("html").alias("html")),
        max_pages,
        "page_id",
    )
    training_df = sample_df.filter(F.octet_length("html") <= TRAINING_PAGE_BYTES)
    return fit_labeller(
        sorted(row.html for row in training_df.collect()), layouts, seed
    )


def fit_labeller(pages: Sequence[str], layouts: int, seed: int) -> BlockLabeller:
    rng = np.random.default_rng(seed)
    page_blocks = [split_blocks(html) for html in pages]
    words = list(
        islice(
            (
                word
                for blocks in page_blocks
                for block in blocks
                for word in block.text.split()
            ),
            LAYOUT_WORDS,
        )
    )
    examples = [
        (blocks, [block.path & (CONTENT | FURNITURE) == CONTENT for block in blocks])
        for blocks in page_blocks
    ]
    examples = [example for example in examples if any(example[1])] + [
        generate_labelled_page(words, rng) for _ in range(layouts)
    ]
    dataset = [
        (block_vectors(blocks), np.array(labels, np.float32))
        for blocks, labels in examples
    ]

    network = BiLSTM.untrained(FEATURE_DIM, HIDDEN_SIZE, rng)
    optimiser = Adam(list(network))
    for step in range(TRAINING_STEPS if dataset else 0):
        features, labels = zip(
            *(
                dataset[index]
                for index in rng.integers(len(dataset), size=PAGES_PER_STEP)
            )
        )
        gradients = network.gradients(
            np.vstack(features),
            np.array(list(map(len, labels))),
            np.concatenate(labels),
        )
        optimiser.step(gradients, LEARNING_RATE * (1 - step / TRAINING_STEPS))
    return BlockLabeller(network)
