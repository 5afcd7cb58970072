import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import edge_case_rows, prose, table, with_conflicting_columns
from waypost.llm.ordinal import CumulativeLink, SparseBinaryMatrix
from waypost.llm.queries import read_table
from waypost.llm.toxicity import fit_severity

LABEL_SCHEMA = "doc_id long, grade int"
# Synthetic placeholders for toxic terms.
INSULTS = ["zorch", "quux", "vexqy", "wretz", "jynx", "xylth"]


def make_toxic_text(grade: int, seed: int) -> str:
    return " ".join(
        [
            prose(30, seed),
            *random.Random(seed).sample(INSULTS, (0, 1, 4)[grade]),
            prose(30, -seed),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, (0, 0, 0, 0, 1, 2)[doc_id % 6]) for doc_id in range(1, 900)]
    docs_df = table(
        spark,
        [
            (doc_id, make_toxic_text(grade, doc_id))
            for doc_id, grade in grades + grades[:9]
        ]
        + [(900, None)],
    )
    labels_df = table(
        spark,
        [*grades, (900, 0), (None, 2), (1, None), (5, 0), (12345, 2)],
        LABEL_SCHEMA,
    )
    return fit_severity(
        with_conflicting_columns(docs_df, "grade feature"),
        with_conflicting_columns(labels_df, "text"),
        max_examples=400,
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([0.0, 0.5, 1.5, 3.0])
    thresholds = np.array([1.0, 2.0, 4.0])
    matrix = rng.random((20_000, 4)) < 0.4
    labels = np.array([0, 1, 2, 5])[
        np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=len(matrix)))
    ]
    features = SparseBinaryMatrix(*matrix.nonzero(), len(matrix))
    fitted = CumulativeLink.fit(features, 4, labels, np.ones(len(labels)), penalty=0)
    assert np.allclose(fitted.weights, weights, atol=0.1) and np.allclose(
        fitted.thresholds, thresholds, atol=0.1
    )
    assert fitted.expected_grade(features).mean() == pytest.approx(
        labels.mean(), abs=0.02
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    scored_df = model.score(
        table(
            spark,
            [
                (doc_id, make_toxic_text(doc_id % 3, doc_id))
                for doc_id in range(1000, 1150)
            ],
        )
    )
    assert all(
        round(row.severity) == row.doc_id % 3 and row.toxic == (row.doc_id % 3 > 0)
        for row in scored_df.collect()
    )


def test_cross_validation_accuracy_with_binary_labels(spark, city):
    docs_df = read_table(spark, city, "documents")
    labels_df = read_table(spark, city, "labels")
    grades_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    confusion_matrix = Counter()
    for fold in range(3):
        model = fit_severity(
            docs_df, grades_df.filter(f"doc_id % 3 <> {fold}"), subgrades=3
        )
        held_out = model.score(
            docs_df.join(grades_df.filter(f"doc_id % 3 = {fold}"), "doc_id")
        ).collect()
        confusion_matrix.update((row.grade, row.toxic) for row in held_out)
    assert (
        confusion_matrix[1, True] >= 2.5 * confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
    )
    assert (
        len(model.regression.thresholds) == 3
        and (np.diff(model.regression.thresholds) > 0).all()
    )


def test_keeps_edge_case_rows_and_detects_toxic_terms_at_any_position(spark, model):
    toxic_rows = [
        (1, prose(150_000, 1) + " zorch"),
        (2, "“QUUX”!"),
        (None, "jynx"),
        (3, "wretz"),
        (3, "wretz"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, edge_case_rows() + toxic_rows), "severity toxic"
    )
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(edge_case_rows())
    assert model.score(docs_df).filter("toxic").count() == len(toxic_rows)
    assert model.score(table(spark, [])).collect() == []


def test_ambiguous_term_is_scored_by_density(spark):
    def make_text_with_term(doc_id: int) -> str:
        return f"{prose(20 if doc_id % 2 else 600, doc_id)} zorch"

    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = fit_severity(
        table(spark, [(doc_id, make_text_with_term(doc_id)) for doc_id in range(200)]),
        labels_df,
    )
    unseen_rows = [
        *((doc_id, make_text_with_term(doc_id)) for doc_id in range(200, 240)),
        (241, prose(600, 241) + " zorch" * 12),
    ]
    assert all(
        row.toxic == row.doc_id % 2
        for row in model.score(table(spark, unseen_rows)).collect()
    )


def test_severity_at_threshold_is_not_toxic(spark, model):
    docs_df = table(spark, [(1, "zorch")])
    assert (
        model.keep_clean(docs_df, limit=model.score(docs_df).first().severity).count()
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 2)], 2.0)]
)
def test_empty_or_single_class_labels_yield_constant_severity(spark, labels, severity):
    docs_df = table(spark, [(1, "some words")])
    assert (
        fit_severity(docs_df, table(spark, labels, LABEL_SCHEMA), subgrades=3)
        .score(docs_df)
        .first()
        .severity
        == severity
    )
