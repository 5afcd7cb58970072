from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from waypost.llm.sentence_pieces import PieceCodec, load_vocabulary
from waypost.sources.workspace import materialize

SHARED_PASSAGE = prose(80, 9000)
# "zorch" is a synthetic placeholder for a toxic term.
CLEAN_DOCS = [(1000 + i, prose(120, i)) for i in range(60)]
TOXIC_DOCS = [(2000 + i, prose(100, 2000 + i) + " zorch") for i in range(20)]
DUPLICATE_DOCS = [
    (3000, CLEAN_DOCS[0][1]),
    (3001, CLEAN_DOCS[1][1].replace("a", "A").replace(" ", "\n")),
]
SHARED_PASSAGE_DOCS = [
    (4000 + i, f"{prose(150, 4000 + i)} {SHARED_PASSAGE} {prose(150, 5000 + i)}")
    for i in range(3)
]


def write_corpus(
    spark, output_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    sources = ("web", "books", None)
    documents = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text) if text else None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        table(spark, documents, DOCUMENT_SCHEMA), "severity key grade"
    ).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:50]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:15]
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        edge_case_rows()
        + CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS,
        labels,
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "member removed_bytes size seed"),
                corpus,
            )
        )
        stage_outputs.append(docs_df.collect())
    clean, deduplicated, span_deduplicated, mixed, _ = stage_outputs
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in stage_outputs[:-1]
    )

    assert Counter(row[:2] for row in clean) == Counter(
        edge_case_rows() + CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    blank_text_ids = [101, 102]
    duplicate_row_ids = [500]
    assert sorted(row.doc_id for row in Counter(clean) - Counter(deduplicated)) == [
        *blank_text_ids,
        *duplicate_row_ids,
        3000,
        3001,
    ]
    assert {
        doc_id
        for doc_id, _ in {row[:2] for row in span_deduplicated}
        - {row[:2] for row in deduplicated}
    } == {4001, 4002}
    assert [
        row.doc_id
        for row in span_deduplicated
        if SHARED_PASSAGE[150:-150] in (row.text or "")
    ] == [4000] and len(span_deduplicated) == len(deduplicated)

    # One source contains the very long document, so the other two are upsampled 3x.
    assert Counter(row for row in mixed if row.source != "books") == {
        row: 3
        for row in span_deduplicated
        if row.source != "books" and (row.text or "").strip()
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    decoded = docs_df.select(
        "doc_id", PieceCodec(load_vocabulary()).decode("piece_ids")
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(row[:2] for row in mixed)
    assert sorted(corpus_pipeline.run(spark, corpus).collect(), key=repr) == sorted(
        stage_outputs[-1], key=repr
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
