"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stockalign.llm.columns import text_or_empty
from stockalign.llm.word_memo import WordCache, to_id_list_array
from stockalign.llm.workers import prepare_workers, read_tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token ids are stored as little-endian uint32 to match the training file format.
ID_TYPE = np.dtype("<u4")

# A plain word consists of Latin letters with optional trailing punctuation.
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([{re.escape(string.punctuation)}]{{0,8}})")


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` tokens, without a shuffle.

    Returns one row per piece with ``id_col``; ``piece``, a zero-based index; ``start``, the token offset
    in the document; ``length``; and ``ids``, packed as ``ID_TYPE`` bytes. Other input columns are dropped.
    Only a document's last piece can be shorter than ``max_length``. Null or empty text produces one piece
    containing only ``eos_id``. Rows with a null or duplicate id are processed like any other document.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for one id")
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_tokenizer(spark, tokenizer_path, DEFAULT_TOKENIZER))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_pieces(
                batch["doc"], encoder.value.encode(batch["text"]), max_length, eos_id
            )

    texts_df = docs.select(
        col(id_col).alias("doc"), text_or_empty(text_col).alias("text")
    )
    schema = StructType(
        [
            texts_df.schema["doc"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts_df.mapInArrow(tokenize_batches, schema.toNullable()).withColumnRenamed(
        "doc", id_col
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        ID_TYPE
    )
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_length)
    row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = (
        np.arange(len(row_indices))
        - (piece_counts.cumsum() - piece_counts)[row_indices]
    )
    lengths = np.minimum(
        token_counts[row_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (np.append(0, lengths.cumsum()) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(row_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            ),
        }
    )


class _Encoder:
    """Wrapper around a serialized ``tokenizers`` tokenizer, loaded lazily on each worker."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, without adding special tokens."""
        if _ignores_whitespace(self._tokenizer):
            return self._memo.encode(pc.ascii_split_whitespace(texts))
        return _encode_each(partial(_ids, self._tokenizer), texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(partial(_encode_each, _build_word_encoder(self._tokenizer)))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_each(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.ListArray:
    return to_id_list_array(map(encode, texts.to_numpy(zero_copy_only=False)))


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace acts only as a delimiter, so a word's token ids do not depend on its position."""
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str("a b\tc\nd\ve\ff\rg  . .")
        if tokenizer.pre_tokenizer
        else []
    )
    return [pre_token for pre_token, _ in pre_tokens] == list("abcdefg..")


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder with a fast path for plain words, enabled only if it matches ``_ids`` on test inputs.

    Normalisation and pre-tokenization take several times as long as the BPE merges. The fast path
    precomputes them once per character and passes the translated word directly to the tokenizer's model.
    """
    encode_full = partial(_ids, tokenizer)
    encode_punctuation = lru_cache(4096)(encode_full)
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    translation_table = [
        "".join(pre_token for pre_token, _ in pre_tokenize(normalize(chr(code))))
        for code in range(0x100)
    ]

    def encode_fast(word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in tokenize(match[1].translate(translation_table))
            ] + encode_punctuation(match[2])
        return encode_full(word)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    test_words = [*added_tokens, *(_LATIN + char for char in string.punctuation)]
    return (
        encode_fast
        if all(encode_fast(word) == encode_full(word) for word in test_words)
        else encode_full
    )
