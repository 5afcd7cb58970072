"""Score documents with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end-of-text token per document. A log-bilinear network predicts
each token's class. The most frequent tokens each have their own class. All others are grouped by suffix,
which is a good signal of language, inflection and punctuation even for unseen words. A class's probability
is split among its words by their add-one smoothed counts, with one count reserved for out-of-vocabulary words.
This normalises the model over an open vocabulary while requiring only a small softmax.

The counts cover every training token and remain distributed. Only a bounded head of the most frequent words is
sent to the tasks. Tail words are looked up with a join, which avoids skew because all hot keys are in the head.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    Spans,
    Texts,
    run_offsets,
    run_indices,
    concat_ranges,
    slice_batches,
)
from waypost.llm.frames import bounded_sample
from waypost.llm.log_bilinear import LogBilinear, Trainer
from waypost.sources.workspace import materialize

LOWERCASE_LOOKUP = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Exclude longer words from the head and longer texts from the warm-up sample, to bound the byte size of both.
HEAD_WORD_BYTES = 64
WARM_UP_TEXT_BYTES = 32_768
WARM_UP_PASSES = 2
SLICE_BYTES = 1_500_000
# Parameter deltas are summed as fixed-point integers, so the result does not depend on task order.
FIXED_POINT_SCALE = 1 << 16
# Number of possible suffixes, where a suffix is a word's last two bytes.
NUM_SUFFIXES = 1 << 16


@dataclass(frozen=True)
class ModelSize:
    """Model sizes. The top ``word_classes`` tokens get output embeddings, the top ``context_words`` input embeddings.

    Other tokens use their suffix's embeddings. The last of the ``ending_classes`` is a catch-all for rarer suffixes.
    """

    context: int = 3
    dimensions: int = 12
    word_classes: int = 256
    ending_classes: int = 128
    context_words: int = 8192
    head_words: int = 1 << 17
    warm_up_documents: int = 1000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError(f"All sizes must be positive: {self}")


def tokenise(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count per text. The end-of-text token is the empty string."""
    texts = Texts.of(column)
    starts, stops, counts = texts.words()
    end_indices = np.cumsum(counts)
    text_ends = texts.offsets[1:]
    spans = Spans(
        np.insert(starts, end_indices, text_ends),
        np.insert(stops, end_indices, text_ends),
        counts + 1,
    )
    return (
        Texts(LOWERCASE_LOOKUP.take(texts.data), texts.offsets)
        .cut(spans)
        .cast(pa.binary()),
        spans.counts,
    )


def encode_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each word as one integer, zero-padding shorter words."""
    texts = Texts.of(words)
    padded = np.pad(texts.data, (2, 0))
    stops = texts.offsets[1:]
    lengths = np.diff(texts.offsets)
    return (padded[stops] * (lengths > 1)).astype(np.uint16) << 8 | padded[
        stops + 1
    ] * (lengths > 0)


class Head(NamedTuple):
    """The most frequent ``words`` in rank order, their ``counts``, and the full vocabulary's add-one total, ``mass``.

    ``ending_groups`` maps each suffix to its class, and ``class_masses`` holds the add-one smoothed count per class.
    """

    words: pa.Array
    counts: np.ndarray
    mass: int
    ending_groups: np.ndarray
    class_masses: np.ndarray
    size: ModelSize

    @classmethod
    def of(cls, counts: DataFrame, mass: int, size: ModelSize) -> "Head":
        """Build the head from a table of ``word`` and ``count``. Suffix frequency ties are broken by byte order."""
        top = _get_most_frequent_words(
            counts.filter(F.length("word") <= HEAD_WORD_BYTES), size.head_words
        )
        words = top["word"].combine_chunks().cast(pa.binary())
        top_counts = top["count"].to_numpy()
        totals = (
            counts.groupBy(F.expr("substring(word, -2) AS ending"))
            .agg(F.expr("sum(count + 1) AS mass"))
            .toArrow()
        )
        word_masses = top_counts[: size.word_classes] + 1
        suffix_masses = np.zeros(NUM_SUFFIXES, np.int64)
        np.add.at(
            suffix_masses,
            encode_suffixes(totals["ending"].combine_chunks()),
            totals["mass"].to_numpy(),
        )
        np.subtract.at(
            suffix_masses, encode_suffixes(words[: size.word_classes]), word_masses
        )

        top_suffixes = np.argsort(-suffix_masses, kind="stable")[
            : min(size.ending_classes - 1, np.count_nonzero(suffix_masses))
        ]
        suffix_groups = np.full(NUM_SUFFIXES, len(top_suffixes), np.int32)
        suffix_groups[top_suffixes] = np.arange(len(top_suffixes))
        group_masses = (
            np.append(
                suffix_masses[top_suffixes],
                suffix_masses.sum() - suffix_masses[top_suffixes].sum(),
            )
            + 1
        )
        return cls(
            words,
            top_counts,
            mass,
            suffix_groups,
            np.append(word_masses, group_masses),
            size,
        )

    def prior(self) -> np.ndarray:
        """Return the add-one smoothed prior probability of each class."""
        return self.class_masses / self.class_masses.sum()

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the head, or the head's length if the token is missing."""
        return pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()

    def examples(
        self, tokens: pa.Array, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target class, given the text ``lengths``. Input id 0 is left padding."""
        suffix_groups = self.ending_groups.take(encode_suffixes(tokens))

        def encode_tokens(max_vocab_size: int) -> np.ndarray:
            vocab_size = min(max_vocab_size, len(self.words))
            return np.where(ranks < vocab_size, ranks, vocab_size + suffix_groups)

        input_ids = encode_tokens(self.size.context_words) + 1
        positions = concat_ranges(0, lengths)
        contexts = [
            np.roll(input_ids, lag) * (positions >= lag)
            for lag in range(1, self.size.context + 1)
        ]
        return np.column_stack(contexts), encode_tokens(self.size.word_classes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and the token ``counts`` of its training corpus."""

    counts: DataFrame
    train_tokens: int
    head: Head
    network: LogBilinear

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under add-one smoothed unigrams and
        ``score`` under the model. Null or empty text is a single end-of-text token. Duplicate rows and rows with
        a null id are each scored. Other columns are ignored. Empty input gives an empty result.
        """
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
        scored = texts.mapInArrow(
            partial(_score_partition, self.head, self.network), _SCORE_SCHEMA
        )
        # Materialize so that the generated row ids stay stable across recomputation.
        head_scores = materialize(
            scored.withColumn("serial", F.monotonically_increasing_id())
        )
        tail_scores = (
            head_scores.selectExpr("serial", "explode(tail) AS word")
            .join(self.counts, "word")
            .groupBy("serial")
            .agg(
                F.expr("count(*) AS known"),
                F.expr("sum(bigint(log10(count + 1) * 1e9 + 0.5)) / 1e9 AS logs"),
            )
        )
        return head_scores.join(tail_scores, "serial", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "in_head + coalesce(known, 0) AS n_known",
            "head_score + coalesce(logs, 0) AS base_score",
            "head_score + coalesce(logs, 0) + gain AS score",
        )


def train_language_model(
    docs: DataFrame, size: ModelSize = ModelSize(), seed: int = 0
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train the network on all of them.

    A short warm-up on at most ``size.warm_up_documents`` gives all tasks the same initial model. Each task then
    trains for one epoch on its partition, and the parameter deltas are averaged, weighted by token count. The
    network therefore depends slightly on partitioning; the counts do not. Word frequency ties are broken by byte
    order. Rows are not deduplicated. With empty input, all words map to one unknown token with probability 1.
    """
    texts = docs.selectExpr("binary(coalesce(text, '')) AS text")
    partial_counts = texts.mapInArrow(_count, "word binary, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    head = Head.of(counts, num_tokens + vocab_size + 1, size)

    initial_model = _warm_up_model(texts, head, seed)
    deltas = (
        texts.mapInArrow(
            partial(_train_partition, head, initial_model, seed),
            "parameter long, change long",
        )
        .groupBy("parameter")
        .agg(F.sum("change").alias("change"))
        .toArrow()
    )
    total_delta = np.bincount(
        deltas["parameter"].to_numpy(),
        deltas["change"].to_numpy(),
        len(initial_model.flat()),
    )
    return LanguageModel(
        counts,
        num_tokens,
        head,
        initial_model.shifted(total_delta / (FIXED_POINT_SCALE * max(num_tokens, 1))),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        yield pa.record_batch(
            tokenise(batch["text"])[0].value_counts().flatten(), names=["word", "count"]
        )


def _get_most_frequent_words(counts: DataFrame, n: int) -> pa.Table:
    """Return the top ``n`` words by count. A histogram gives the cutoff count, so few other words need sorting."""
    histogram = (
        counts.groupBy("count")
        .agg(F.expr("count(*) AS words"))
        .orderBy(F.desc("count"))
        .limit(n)
        .toArrow()
    )
    cutoffs = histogram["count"].to_numpy()[histogram["words"].to_numpy().cumsum() >= n]
    frequent_words = counts.filter(F.col("count") >= int(cutoffs.max(initial=0)))
    return frequent_words.orderBy(F.desc("count"), "word").limit(n).toArrow()


def _warm_up_model(texts: DataFrame, head: Head, seed: int) -> LogBilinear:
    size, prior = head.size, head.prior()
    short_texts = texts.filter(F.length("text") <= WARM_UP_TEXT_BYTES)
    tokens, lengths = tokenise(
        bounded_sample(short_texts, size.warm_up_documents, "text")
        .toArrow()["text"]
        .combine_chunks()
    )
    num_inputs = 1 + size.context_words + size.ending_classes
    trainer = Trainer(
        LogBilinear.untrained(
            num_inputs, len(prior), size.context, size.dimensions, seed
        ),
        prior,
        seed,
    )
    examples = head.examples(tokens, head.ranks(tokens), lengths)
    for _ in range(WARM_UP_PASSES):
        trainer.learn(*examples)
    return trainer.model


def _train_partition(
    head: Head, start: LogBilinear, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(start, head.prior(), seed)
    num_tokens = 0
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        tokens, lengths = tokenise(batch["text"])
        trainer.learn(*head.examples(tokens, head.ranks(tokens), lengths))
        num_tokens += len(tokens)
    weighted_delta = (
        np.rint((trainer.model.flat() - start.flat()) * FIXED_POINT_SCALE).astype(
            np.int64
        )
        * num_tokens
    )
    yield pa.record_batch(
        {
            "parameter": np.flatnonzero(weighted_delta),
            "change": weighted_delta[weighted_delta != 0],
        }
    )


_SCORE_SCHEMA = "doc_id long, n_tokens long, in_head long, head_score double, gain double, tail array<binary>"


def _score_partition(
    head: Head, network: LogBilinear, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the unigram score with tail words treated as unseen, and the network's gain over the full unigram score.

    A word's probability within its class is the same under both models, so ``gain`` depends only on the classes.
    """
    prior = head.prior()
    log_counts = np.log10(np.append(head.counts, 0) + 1)
    unigram_log_probs = np.log(head.class_masses / head.mass)
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        tokens, lengths = tokenise(batch["text"])
        ranks = head.ranks(tokens)
        doc_indices = run_indices(lengths)
        contexts, classes = head.examples(tokens, ranks, lengths)
        gains = (
            network.log_probabilities(contexts, classes, prior)
            - unigram_log_probs[classes]
        ) / np.log(10)
        in_tail = ranks == len(head.words)
        tail_sizes = np.bincount(doc_indices[in_tail], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "in_head": lengths - tail_sizes,
                "head_score": np.bincount(doc_indices, log_counts[ranks])
                - lengths * np.log10(head.mass),
                "gain": np.bincount(doc_indices, gains),
                "tail": pa.ListArray.from_arrays(
                    run_offsets(tail_sizes), tokens.filter(in_tail)
                ),
            }
        )
