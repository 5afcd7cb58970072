import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import edge_case_rows, table, with_conflicting_columns
from waypost.llm.language_model import LanguageModel, ModelSize, train_language_model
from waypost.llm.log_bilinear import LogBilinear
from waypost.llm.queries import language_model_scores

SMALL_MODEL_SIZE = ModelSize(
    word_classes=11, ending_classes=6, context_words=15, head_words=20
)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_stats(text: str | None, counts: Counter) -> tuple:
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def next_token_probability(
    model: LanguageModel, counts: Counter, context: list[bytes], token: bytes
) -> float:
    """Return P(token | context), normalised over the vocabulary plus one out-of-vocabulary word per suffix class."""
    ranks = {
        word: rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))
        )
    }
    suffixes = Counter(
        word[-2:]
        for word in list(ranks)[SMALL_MODEL_SIZE.word_classes :]
        for _ in range(counts[word] + 1)
    )
    top_suffixes = sorted(suffixes, key=lambda suffix: (-suffixes[suffix], suffix))[
        : SMALL_MODEL_SIZE.ending_classes - 1
    ]

    def get_class_id(word: bytes, cutoff: int) -> int:
        return (
            ranks[word]
            if ranks.get(word, cutoff) < cutoff
            else cutoff + [*top_suffixes, word[-2:]].index(word[-2:])
        )

    input_ids = [
        get_class_id(word, SMALL_MODEL_SIZE.context_words) + 1 for word in context[::-1]
    ] + [0] * SMALL_MODEL_SIZE.context
    context_vector = (
        model.network.inputs[input_ids[: SMALL_MODEL_SIZE.context]].ravel()
        @ model.network.positions
    )
    exp_logits = np.exp(
        (model.network.outputs @ context_vector + model.network.biases).astype(float)
    )
    weights = {
        word: (counts[word] + 1)
        * exp_logits[get_class_id(word, SMALL_MODEL_SIZE.word_classes)]
        for word in [*counts, token]
    }
    return weights[token] / (
        sum(map(weights.get, counts))
        + exp_logits[SMALL_MODEL_SIZE.word_classes :].sum()
    )


def make_sequential_text(seed: int) -> str:
    """Generate synthetic text with a predictable word order: w3 is nearly always followed by w4, and so on."""
    rng = random.Random(seed)
    steps = range(seed, seed + 60)
    return " ".join(
        f"w{step % 10}" if rng.random() < 0.9 else f"R{rng.randrange(40)}"
        for step in steps
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = LogBilinear(
        *(rng.normal(0, 0.5, shape) for shape in [(5, 3), (6, 3), (4, 3), 4])
    )
    contexts = rng.integers(5, size=(6, 2))
    classes = rng.integers(4, size=6)
    noise = rng.integers(4, size=(2, 3))

    def compute_loss() -> float:
        logits = (
            model.inputs[contexts].reshape(6, -1) @ model.positions @ model.outputs.T
            + model.biases
            - np.log(3)
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(6), classes]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    for param, gradient in zip(model, model.gradients(contexts, classes, noise)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("spread", [0.5, 4])
def test_probabilities_sum_to_one_even_with_extreme_logits(spread):
    rng = np.random.default_rng(2)
    model = LogBilinear(
        *(
            rng.normal(0, spread, shape).astype(np.float32)
            for shape in [(5, 3), (6, 3), (4, 3), 4]
        )
    )
    contexts = rng.integers(5, size=(300, 2)).repeat(4, axis=0)
    classes = np.tile(np.arange(4), 300)
    log_probs = model.log_probabilities(
        contexts, classes, np.array([0.1, 0.2, 0.3, 0.4])
    )
    assert np.isfinite(log_probs).all() and np.allclose(
        np.exp(log_probs).reshape(-1, 4).sum(axis=1), 1, atol=1e-3
    )


def test_scores_match_normalised_reference_and_reflect_word_order(spark):
    texts = [make_sequential_text(seed) for seed in range(1500)]
    counts = Counter(token for text in texts for token in tokenize(text))
    model = train_language_model(
        table(spark, enumerate(texts)).repartition(3), SMALL_MODEL_SIZE
    )
    eval_texts = [
        make_sequential_text(5000) + " unseen",
        " ".join(reversed(make_sequential_text(5000).split())),
        "",
    ]
    forward, backward, _ = scored = sorted(
        model.score(table(spark, enumerate(eval_texts))).collect()
    )
    for text, row in zip(eval_texts, scored):
        tokens = tokenize(text)
        probs = [
            next_token_probability(model, counts, tokens[:pos], token)
            for pos, token in enumerate(tokens)
        ]
        assert row[1:] == (
            *reference_unigram_stats(text, counts),
            pytest.approx(np.log10(probs).sum(), rel=1e-4),
        )
    assert (
        forward.score > 0.7 * forward.base_score
        and backward.score < backward.base_score
    )


def test_out_of_vocabulary_words_are_scored_by_suffix(spark):
    # Two synthetic languages in which every word is unique.
    texts = [
        " ".join(f"{seed}-{pos}{('os', 'en')[seed % 2]}" for pos in range(60))
        for seed in range(1500)
    ]
    model = train_language_model(table(spark, enumerate(texts)), SMALL_MODEL_SIZE)
    eval_texts = [
        " ".join(["novos"] * 20 + ["neuen"] * 20),
        " ".join(["novos", "neuen"] * 20),
    ]
    grouped, interleaved = sorted(
        model.score(table(spark, enumerate(eval_texts))).collect()
    )
    assert grouped.n_known == 1 and grouped.base_score == pytest.approx(
        interleaved.base_score
    )
    assert (
        grouped.score > grouped.base_score + 5
        and interleaved.score < interleaved.base_score
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*edge_case_rows(), (1, "y" * 100_000), (2, "y" * 100_000 + " new")]
    docs = with_conflicting_columns(table(spark, rows), "word count score serial tail")
    counts = Counter(
        token for doc_id, text in rows if doc_id != 2 for token in tokenize(text)
    )
    model = train_language_model(docs.filter("NOT doc_id <=> 2"), SMALL_MODEL_SIZE)
    scored = model.score(docs).collect()
    assert model.train_tokens == counts.total()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert all(
        row[1:4] == reference_unigram_stats(dict(rows)[row.doc_id], counts)
        and row.score < 0
        for row in scored
    )


def test_handles_empty_input(spark):
    model = train_language_model(table(spark, []))
    assert model.score(table(spark, [])).collect() == []
    assert model.score(table(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_city):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_city}/documents.parquet").to_pylist()
    }
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    rows = language_model_scores(spark, small_city).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_unigram_stats(
            texts[row.doc_id], counts
        )
        assert row.train_tokens == counts.total()
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
