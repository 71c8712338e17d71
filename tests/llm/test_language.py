"""Tests for language identification using hyperdimensional profiles."""

from __future__ import annotations

import numpy as np
import pytest

from stockalign.llm.language import (
    identify_languages,
    fit_language_profiles,
    letter_vectors,
)
from stockalign.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    prose,
    read_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELLED_SCHEMA = "lang string, text string"


def generate_greek_text(seed):
    return " ".join(generate_words(seed, 200, "αλ φα ωμ εγ πι"))


@pytest.fixture(scope="module")
def profiles(spark):
    examples = [
        ("kl", prose(0, 200)),
        ("el", generate_greek_text(0)),
        (None, "zzz"),
        ("no letters", "123"),
        ("null", None),
    ]
    return fit_language_profiles(create_df(spark, LABELLED_SCHEMA, examples))


def test_prototype_is_sum_of_bound_and_permuted_letter_vectors(spark):
    def encode_letter(letter, shift):
        bits = np.unpackbits(
            letter_vectors(np.array([ord(letter)]), 256).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    trigrams = [
        text[i : i + 3]
        for text in ("\0abab\0é\0ab\0", "\0ab\0")
        for i in range(len(text) - 2)
    ]
    expected = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in trigrams
    )
    model = fit_language_profiles(
        create_df(
            spark, LABELLED_SCHEMA, [("x", "ABab, 12 É ab"), ("x", "ab")]
        ).repartition(2),
        256,
    )
    assert model.prototypes[0] == pytest.approx(expected / np.linalg.norm(expected))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    true_languages = dict(
        zip(
            *(read_column(medium_dir, "documents", name) for name in ("doc_id", "lang"))
        )
    )
    held_out = [
        row
        for row in collect_sorted_by_id(document_languages(spark, medium_dir))
        if row["held_out"]
    ]
    assert 150 < len(held_out) < 250
    assert (
        np.mean([row["lang_pred"] == true_languages[row["doc_id"]] for row in held_out])
        > 0.95
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [prose(1), generate_greek_text(1), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    assert profiles.languages == ("el", "kl")
    assert [row["lang_pred"] for row in rows[:2]] == ["kl", "el"]
    for text, row in zip(texts, rows):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row["score"] <= 1


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    tied_examples = create_df(spark, LABELLED_SCHEMA, [("b", "word"), ("a", "word")])
    assert fit_language_profiles(tied_examples).identify("word") == ("a", 1.0)
    assert fit_language_profiles(tied_examples.limit(0)).identify("word") == (
        "und",
        0.0,
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(tied_examples, max_languages=1)


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, profiles
):
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, prose(2))] * 2),
        "lang_pred",
        "score",
    )
    assert to_multiset(
        identify_languages(docs, profiles).select("doc_id", "lang_pred")
    ) == to_multiset([(None, "kl")] * 2)
    assert identify_languages(create_documents_df(spark, []), profiles).isEmpty()
