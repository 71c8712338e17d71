"""Tests for the k-nearest-neighbour quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import desc

from stockalign.llm.quality_classifier import fit_quality_model, score_quality
from stockalign.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    read_column,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    return prose(seed).upper().replace(" ", "!! ")


EXAMPLES = [*map(prose, range(30)), *map(junk, range(30, 40))]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(42)),
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
    ]
    return with_conflicting_columns(
        create_documents_df(spark, [*EXAMPLES, None, " "]), "id", "label"
    ), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    rows = collect_sorted_by_id(quality_scores(spark, medium_dir))
    labels = dict(
        zip(
            *(read_column(medium_dir, "labels", name) for name in ("doc_id", "quality"))
        )
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert {labels[row["doc_id"]] for row in held_out_rows} == {0, 1}
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.97
    )

    flipped_labels = labels | {
        row["doc_id"]: 1 - labels[row["doc_id"]] for row in held_out_rows
    }
    create_df(spark, LABELS_SCHEMA, flipped_labels.items()).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_sorted_by_id(quality_scores(spark, str(tmp_path))) == rows


def test_score_is_weighted_mean_of_nearest_neighbour_labels(spark, model):
    similarities = model.examples @ model.examples.T
    weights = (
        np.where(similarities >= np.sort(similarities)[:, [-15]], similarities, 0) ** 2
    )
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(create_documents_df(spark, EXAMPLES), model, 15, 2)
        )
    ]
    assert sorted(scores) == pytest.approx(
        sorted(weights @ model.labels / weights.sum(axis=1)), abs=1e-5
    )


def test_tied_neighbours_all_vote_and_min_score_is_inclusive(spark):
    docs_df = create_documents_df(spark, ["Aa bb", "Bb aa"])
    tied_model = fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    scored_df = score_quality(docs_df, tied_model, neighbours=1, min_score=0.5)
    assert to_multiset(scored_df.select("score", "predicted")) == to_multiset(
        [(0.5, 1)] * 2
    )


def test_training_sample_is_capped_and_independent_of_row_order_and_duplicates(
    labelled,
):
    docs_df, labels_df = labelled
    baseline_model = fit_quality_model(docs_df, labels_df, max_examples=12)
    refit_model = fit_quality_model(
        docs_df.union(docs_df).orderBy(desc("text")).repartition(3),
        labels_df,
        max_examples=12,
    )
    assert len(baseline_model.labels) == 12
    assert np.array_equal(baseline_model.examples, refit_model.examples)


def test_scores_unseen_and_edge_case_texts(spark, model):
    texts = [prose(100), junk(101), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(score_quality(create_documents_df(spark, texts), model))
    assert [row["predicted"] for row in rows[:2]] == [1, 0]
    assert all(
        0 <= row["score"] <= bool(split_words(text)) for text, row in zip(texts, rows)
    )


def test_handles_no_labels_null_ids_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, "word")] * 2),
        "score",
        "predicted",
    )
    untrained_model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert to_multiset(
        score_quality(docs_df, untrained_model).select("doc_id", "score", "predicted")
    ) == to_multiset([(None, 0.5, 1)] * 2)
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
