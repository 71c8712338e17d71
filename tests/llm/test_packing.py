"""Tests for tokenization, chunking and best-two-fit sequence packing."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, shiftright
from tokenizers import Tokenizer

from stockalign.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from stockalign.llm.queries import packing_plan
from stockalign.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from stockalign.llm.word_memo import ID_LIST_TYPE, WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    prose,
    read_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunk_texts(texts, max_length, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start // max_length, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def validate_sequence_lengths(packed):
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        to_multiset(packed.select("sequence_id", "offset", "length")).elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    random_text = "".join(
        random.Random(0).choices([*map(chr, range(0x100)), *"as' .ÉT" * 30], k=20_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        "it's a<|endoftext|>b <|ENDOFTEXT|> ' s \u0301x",
        "one " * 99,
        "one " * 100,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts), "doc", "ids")
    assert to_multiset(
        tokenize_into_pieces(docs, 100, tokenizer_path(name))
    ) == to_multiset(reference_chunk_texts(texts, 100, name))


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    plan = packing_plan(spark, small_dir)
    pieces = reference_chunk_texts(read_column(small_dir, "documents", "text"), 2048)
    assert to_multiset(plan.drop("sequence_id", "offset")) == to_multiset(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    sequence_lengths = validate_sequence_lengths(plan)
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_replacing_smallest_item_with_two_saves_a_bin():
    # Greedy packing alone needs three bins: 5 + 4, 3 + 3 + 3 and 2.
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[i] for i in item_indices] for item_indices in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@pytest.mark.parametrize("seed", range(20))
def test_packs_each_item_once_without_exceeding_bin_capacity(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(seed, 100 - 3 * seed) for _ in range(300)]
    bins = list(best_two_fit(lengths, 100))
    assert sorted(i for item_indices in bins for i in item_indices) == list(range(300))
    assert all(sum(lengths[i] for i in item_indices) <= 100 for item_indices in bins)


def test_sequences_concatenate_pieces_by_offset_regardless_of_row_order(spark):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, [prose(seed, seed) for seed in range(60)]), 64
    )
    packed = pack_pieces(pieces, 64, pieces_per_shard=40)
    assert to_multiset(packed) == to_multiset(
        pack_pieces(pieces.repartition(3), 64, pieces_per_shard=40)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_sequence_lengths(packed)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed = pack_pieces(
        spark.range(3000).select(lit(5).alias("length")), 10, pieces_per_shard=100
    )
    assert validate_sequence_lengths(packed).total() == 15_000
    assert max(to_multiset(packed.select(shiftright("sequence_id", 24))).values()) < 300


def test_handles_invalid_lengths_conflicting_columns_and_empty_input(spark):
    pieces = with_conflicting_columns(
        create_df(spark, "length int", zip([None, -1, 11, 10, 10])),
        "offset",
        "hash",
        "shard",
    )
    expected = [(None, None), (-1, None), (11, None), (10, 0), (10, 0)]
    assert to_multiset(
        pack_pieces(pieces, 10).select("length", "offset", "hash")
    ) == to_multiset((*row, "extra") for row in expected)
    assert pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "remembers_all"), [(1 << 20, True), (500, False), (0, False)]
)
def test_word_cache_results_are_independent_of_capacity(max_bytes, remembers_all):
    cache_misses = []

    def encode_utf8(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    cache = WordCache(encode_utf8, max_bytes)
    for seed in range(5):
        texts = [generate_words(seed, 100), [], generate_words(seed + 1, 30)]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list("".join(words).encode()) for words in texts
        ]
    assert (len(cache_misses) == len(set(cache_misses))) == remembers_all
