"""Tests for streaming Viterbi tokenization against the sentencepiece library and a brute-force search."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from stockalign.llm.queries import sentence_piece_ids
from stockalign.llm.sentence_pieces import DEFAULT_MODEL, SentencePieceTokenizer
from stockalign.llm.viterbi import UnigramSegmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    read_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def package(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(spark, model_path):
    return SentencePieceTokenizer(spark, model_path)


def test_stored_documents_match_sentencepiece_ids_and_round_trip(
    spark, small_dir, package
):
    rows = collect_sorted_by_id(sentence_piece_ids(spark, small_dir))
    assert [row["ids"] for row in rows] == package.encode(
        read_column(small_dir, "documents", "text")
    )
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)


def test_edge_case_and_random_texts_match_sentencepiece_ids_and_round_trip(
    spark, model, package
):
    rng = random.Random(0)
    pieces = [
        package.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(package))
    ]
    random_texts = [
        "".join(rng.choices(pieces, k=40)).replace(" ", rng.choice(["", " ", "   "]))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, " " * 77, "-" * 10_001, "<s> <0x41> </s>", *random_texts]
    rows = collect_sorted_by_id(
        model.decode(model.encode(create_documents_df(spark, texts)))
    )
    assert [row["ids"] for row in rows] == [
        text if text is None else package.encode(text) for text in texts
    ]
    assert [row["decoded"] for row in rows] == texts


def test_special_and_invalid_ids_decode_as_documented(spark, model, package):
    word_ids = package.encode("word")
    lead_byte_id = package.piece_to_id("<0xC3>")
    cases = [
        ([1, *word_ids, 2], "word"),
        ([*word_ids, None, -1, 10**6], "word" + " ⁇ " * 3),
        ([lead_byte_id], "\ufffd"),
    ]
    decoded_df = model.decode(
        create_df(
            spark, "ids array<int>, expected string", [*cases, ([], ""), (None, None)]
        )
    )
    assert all(row.decoded == row.expected for row in decoded_df.collect())


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, "a▁b")] * 2),
        "ids",
        "decoded",
    )
    assert to_multiset(
        model.decode(model.encode(docs_df)).select("doc_id", "decoded")
    ) == to_multiset([(None, "a b")] * 2)
    assert model.decode(model.encode(create_documents_df(spark, []))).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        model.decode(model.encode(docs_df)).select("decoded").first()[0] == "a\ufffdb"
    )


def generate_piece_scores(rng):
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(8)),
    ]
    return {piece: -rng.uniform(1, 9) for piece in pieces}


@pytest.mark.parametrize("seed", range(20))
def test_segmentation_maximizes_log_probability(seed):
    rng = random.Random(seed)
    scores = generate_piece_scores(rng)
    text = "".join(rng.choices("ab", k=16))

    def score_segmentations(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return (
            [
                scores[piece] + total
                for piece in prefixes
                for total in score_segmentations(suffix[len(piece) :])
            ]
            if suffix
            else [0]
        )

    pieces = list(UnigramSegmenter(scores).segment(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(max(score_segmentations(text)))


def test_breaks_ties_by_longer_last_piece_and_emits_unknown_characters_separately():
    assert list(UnigramSegmenter({"a": -1.5, "aa": -2.5}).segment("aaa?")) == [
        "a",
        "aa",
        "?",
    ]


def test_streams_pieces_with_bounded_lookahead():
    rng = random.Random(0)
    segmenter = UnigramSegmenter(generate_piece_scores(rng))
    char_iter = iter(rng.choices("ab", k=50_000))
    emitted_chars = 0
    for piece in segmenter.segment(char_iter):
        assert (
            50_000 - char_iter.__length_hint__() - emitted_chars
            <= 20 * segmenter.longest_piece
        )
        emitted_chars += len(piece)
    assert emitted_chars == 50_000
