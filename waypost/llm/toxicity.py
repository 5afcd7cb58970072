"""Toxicity severity scoring with an ordinal regression model trained on labelled documents.

Features are words and their prefixes (stems), so that rare word forms share signal with related ones. Density
features indicate that a word or stem makes up a large share of the text, because a term that also has harmless
uses appears in any long text. Spark counts the features over the labelled sample and selects those associated
with toxic labels. Only the resulting sparse matrix is collected to the driver for fitting, and only features
with a positive weight are sent to the executors for scoring.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    SLICE_ROWS,
    Texts,
    run_offsets,
    run_indices,
    slice_batches,
)
from waypost.llm.frames import bounded_sample, sanitize_utf8
from waypost.llm.ordinal import CumulativeLink, SparseBinaryMatrix
from waypost.sources.workspace import materialize, scratch_scope

# Word bytes after lowercasing: ASCII letters and digits, and all non-ASCII bytes.
IS_WORD_BYTE = np.isin(
    np.arange(256), [*(ascii_lowercase + digits).encode(), *range(128, 256)]
)
# Non-ASCII punctuation and whitespace: Latin-1 symbols, general punctuation and CJK punctuation.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
STEM_BYTES = (4, 5, 6)
# Density thresholds: for each N, a word or stem gets an extra feature if it is at least 1 in N of a text's words.
DENSITIES = (256, 64)
# The upper bits hold the hash of a word or stem. The lower bits hold the text's row index within its slice.
ROW_BITS = (SLICE_ROWS - 1).bit_length()
TERM_BITS = 64 - ROW_BITS
# A candidate feature must be over MIN_LIFT times as common in toxic texts, and significant at the 1% level.
MIN_LIFT = 2
MIN_LIKELIHOOD_RATIO_STATISTIC = 6.63
# L1 penalty for barely significant features, since some terms in a large vocabulary pass the test by chance.
UNCERTAINTY_PENALTY = 4.0

_TOTAL_COUNT_FEATURE = -1


def extract_text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs as two arrays, sorted by feature."""
    texts = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(column), UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    starts, stops, word_counts = texts.words(IS_WORD_BYTE)
    rows = run_indices(word_counts).astype(np.uint64)
    pairs = [texts.hashes(starts, stops) << ROW_BITS | rows]
    for size in STEM_BYTES:
        has_stem = stops - starts >= size
        pairs.append(
            ~texts.hashes(starts[has_stem], starts[has_stem] + size) << ROW_BITS
            | rows[has_stem]
        )
    unique_pairs, term_counts = np.unique(np.concatenate(pairs), return_counts=True)
    rows, terms = (unique_pairs & (1 << ROW_BITS) - 1).view(np.int64), (
        unique_pairs >> ROW_BITS
    ).view(np.int64)
    level_masks = [
        slice(None),
        *(term_counts * denominator >= word_counts[rows] for denominator in DENSITIES),
    ]
    features = [
        terms[mask] | level << TERM_BITS for level, mask in enumerate(level_masks)
    ]
    return np.concatenate([rows[mask] for mask in level_masks]), np.concatenate(
        features
    )


def presence(column: pa.Array, features: np.ndarray) -> SparseBinaryMatrix:
    """Build a binary matrix of which ``features`` occur in each text. ``features`` must be sorted ascending."""
    rows, feature_ids = extract_text_features(column)
    columns = np.searchsorted(features, feature_ids)
    in_vocabulary = np.append(features, -1)[columns] == feature_ids
    return SparseBinaryMatrix(rows[in_vocabulary], columns[in_vocabulary], len(column))


class SeverityModel(NamedTuple):
    """A fitted severity model that scores each row independently, without a shuffle.

    Null and empty texts have no features and get the model's lowest severity. Long texts are not truncated,
    and length dilutes only terms whose density was more informative than their presence during training.
    Duplicate rows get identical scores. Empty input produces an empty result.
    """

    features: np.ndarray
    regression: CumulativeLink

    def severity(self, text: str | Column) -> Column:
        """Return the expected grade for a text column."""

        @F.arrow_udf("double")
        def expected_severity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})], "text")
            scores = [
                self.regression.expected_grade(presence(batch["text"], self.features))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return expected_severity(sanitize_utf8(text))

    def score(self, docs: DataFrame, limit: float = 0.5) -> DataFrame:
        """Add the ``severity`` of each ``text`` and a ``toxic`` flag for severities strictly above ``limit``.

        Existing columns with those names are overwritten. All other columns are preserved.
        """
        return docs.withColumn("severity", self.severity("text")).withColumn(
            "toxic", F.col("severity") > limit
        )

    def keep_clean(self, docs: DataFrame, limit: float = 0.5) -> DataFrame:
        """Return the non-toxic rows of ``docs`` unchanged."""
        return docs.filter(self.severity("text") <= limit)


@scratch_scope()
def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    subgrades: int = 1,
    max_examples: int = 40_000,
    max_features: int = 4096,
    penalty: float = 0.15,
) -> SeverityModel:
    """Fit a model on ``text`` from ``docs`` and ``grade`` from ``labels`` (0 is harmless), joined on ``doc_id``.

    Each class (harmless, toxic) is sampled to at most ``max_examples`` and reweighted to its original share.
    For binary labels, set ``subgrades`` above 1: an initial fit finds the predictive features, and the toxic
    examples are then bucketed into quantile grades, starting at 1, by how many of those features they contain.
    ``penalty`` is the L1 penalty for highly significant features. Less significant ones are penalised more.

    Labels containing nulls are ignored, and the highest grade per id is used. An id with several texts yields
    one example. With no labels the model always predicts 0, and with a single grade it always predicts that grade.
    """
    sample, class_weights = _sample_labels_by_class(labels, max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
    )
    features, test_statistics = _select_significant_features(examples, max_features)
    penalties = np.maximum(
        UNCERTAINTY_PENALTY * (MIN_LIKELIHOOD_RATIO_STATISTIC / test_statistics) ** 2,
        penalty,
    )
    matrix, grades = _collect_feature_matrix(examples, features)
    sample_weights = np.where(grades > 0, class_weights[True], class_weights[False])
    regression = CumulativeLink.fit(
        matrix, len(features), grades, sample_weights, penalties
    )
    if subgrades > 1 and regression.weights.any():
        toxic_feature_counts = matrix.times(regression.weights > 0)
        thresholds = np.quantile(
            toxic_feature_counts[grades > 0], np.arange(1, subgrades) / subgrades
        )
        grades = np.where(
            grades > 0, 1 + np.searchsorted(thresholds, toxic_feature_counts), 0
        )
        regression = CumulativeLink.fit(
            matrix, len(features), grades, sample_weights, penalties
        )
    is_active = regression.weights > 0
    return SeverityModel(
        features[is_active], regression._replace(weights=regression.weights[is_active])
    )


def _sample_labels_by_class(
    labels: DataFrame, sample_size: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Sample up to ``sample_size`` labels per class, and return them with each class's inverse sampling rate."""
    grades = materialize(
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("int(max(grade)) AS grade"))
    )
    by_class = {
        is_toxic: grades.filter((F.col("grade") > 0) == is_toxic)
        for is_toxic in (False, True)
    }
    sample = reduce(
        DataFrame.union,
        (bounded_sample(df, sample_size, "doc_id") for df in by_class.values()),
    )
    return materialize(sample), {
        is_toxic: max(df.count() / sample_size, 1.0)
        for is_toxic, df in by_class.items()
    }


def _select_significant_features(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features that are significantly more common in toxic examples, with their likelihood-ratio statistics.

    A density level is selected only if its statistic exceeds those of all lower levels of the same word or stem.
    """
    counts = materialize(
        examples.mapInArrow(_count_features, "feature long, toxic long, harmless long")
        .groupBy("feature")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(harmless) AS harmless"))
        .filter(f"toxic > 1 OR feature = {_TOTAL_COUNT_FEATURE}")
    )
    _, n_toxic, n_harmless = counts.filter(
        f"feature = {_TOTAL_COUNT_FEATURE}"
    ).first() or (0, 0, 0)

    def loglik_sql(hits: str, misses: str) -> str:
        return " + ".join(
            f"coalesce(({n}) * ln(try_divide({n}, {hits} + {misses})), 0)"
            for n in (hits, misses)
        )

    alt_loglik = f"{loglik_sql('toxic', 'harmless')} + {loglik_sql(f'{n_toxic} - toxic', f'{n_harmless} - harmless')}"
    term_window = Window.partitionBy(F.col("feature") % (1 << TERM_BITS)).orderBy(
        "feature"
    )
    selected = (
        counts.filter(f"toxic * {n_harmless} > {MIN_LIFT} * harmless * {n_toxic}")
        .selectExpr(
            "feature",
            f"2 * ({alt_loglik} - ({loglik_sql(str(n_toxic), str(n_harmless))})) AS evidence",
        )
        .filter(f"evidence > {MIN_LIKELIHOOD_RATIO_STATISTIC}")
        .withColumn(
            "rival",
            F.max("evidence").over(
                term_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("rival IS NULL OR evidence > rival")
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 4 << 20):
        rows, features = extract_text_features(batch["text"])
        rows = np.append(np.arange(len(batch)), rows)
        features = np.append(np.full(len(batch), _TOTAL_COUNT_FEATURE), features)
        run_starts = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
        is_toxic = (batch["grade"].to_numpy() > 0).astype(np.int64)[rows]
        toxic_counts = np.add.reduceat(is_toxic, run_starts)
        harmless_counts = np.add.reduceat(1 - is_toxic, run_starts)
        yield pa.record_batch(
            {
                "feature": features[run_starts],
                "toxic": toxic_counts,
                "harmless": harmless_counts,
            }
        )


def _collect_feature_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            rows, columns, row_count = presence(batch["text"], features)
            flat_indices = pa.array(
                columns[np.argsort(rows, kind="stable")], pa.int32()
            )
            indices = pa.ListArray.from_arrays(
                run_offsets(np.bincount(rows, minlength=row_count)), flat_indices
            )
            yield batch.drop_columns("text").append_column("columns", indices)

    table = (
        examples.mapInArrow(
            vectorize_batches,
            f"{examples.drop('text').schema.toDDL()}, columns array<int>",
        )
        .groupBy("doc_id", "grade")
        .agg(F.max("columns").alias("columns"))
        .toArrow()
        .sort_by("doc_id")
    )
    indices = table["columns"].combine_chunks()
    matrix = SparseBinaryMatrix(
        run_indices(indices.value_lengths().to_numpy()),
        indices.flatten().to_numpy(),
        len(table),
    )
    return matrix, table["grade"].to_numpy()
