"""Tests for the pipeline from raw documents to packed sequences. The texts and email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from stockalign.llm.tokens import tokenize_into_pieces
from stockalign.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def good_texts(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars > 2000 AND text NOT RLIKE '[0-9]|rights'"
    )
    return [row["text"] for row in collect_sorted_by_id(clean_docs)]


def test_each_stage_filters_or_cleans_documents(spark, small_dir, good_texts):
    first, second, third, fourth = good_texts[:4]
    repetitive_text = (
        " ".join(f"{word} {word} {word}" for word in fourth.split())
        .upper()
        .replace(" ", "! ", 100)
    )
    texts = [
        first,
        f"Home | News | Shop\n{second}",
        f"{third} Mail a@b.test.",
        f"{first} Again.",
        repetitive_text,
        "Short.",
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[0, 1, 2, 3, 4], [0, 1, 2, 3], [0, 1, 2], [0, 1, 2]]

    expected_texts = [first, second, f"{third} Mail [EMAIL]."]
    assert to_multiset(docs) == to_multiset(
        (doc_id, text, None, None, len(text))
        for doc_id, text in enumerate(expected_texts)
    )
    pieces = tokenize_into_pieces(create_documents_df(spark, expected_texts))
    assert to_multiset(
        corpus_pipeline.pack_sequences(spark, docs, small_dir).select(pieces.columns)
    ) == to_multiset(pieces)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_input_columns_with_conflicting_names_and_edge_case_values(
    spark, small_dir, good_texts, name
):
    rows = [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, good_texts[0], good_texts[0]]
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "score",
        "clean_text",
        "spans",
        "document",
    )
    result = STAGES[name](spark, docs, small_dir)
    assert result.dtypes == docs.dtypes
    row_counts = to_multiset(result)
    assert row_counts[(None, good_texts[0], None, None, None, *["extra"] * 6)] == 2
    assert row_counts[(None,) * 5 + ("extra",) * 6] == (
        name in ("ngram_jaccard_join", "pii")
    )


def test_cli_writes_sequences_containing_most_documents(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences)
    assert 120 < len({piece.doc_id for row in sequences for piece in row.pieces}) < 180


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
