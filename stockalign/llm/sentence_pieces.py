"""SentencePiece encoding and decoding of text columns using streaming Viterbi segmentation.

The ``sentencepiece`` package is used only to load the model file and normalise text. The token ids
match that package's output for unigram and BPE models without user-defined symbols.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from stockalign.llm.columns import to_valid_utf8
from stockalign.llm.viterbi import MergeSegmenter, Segmenter, UnigramSegmenter
from stockalign.llm.word_memo import WordCache, to_id_list_array
from stockalign.llm.workers import batch_udf, read_tokenizer

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"


class SentencePieceTokenizer:
    """Tokenizer that broadcasts its model once. Encoding and decoding are deterministic and require no shuffle."""

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        self._model = spark.sparkContext.broadcast(
            _Model(read_tokenizer(spark, model_path, DEFAULT_MODEL))
        )

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Add a column of token ids, without truncation or BOS/EOS tokens.

        Empty text produces an empty array, and null stays null. Out-of-vocabulary characters are
        encoded as byte tokens, or as the unknown id if the model has no byte fallback.
        """
        model = self._model
        encode_udf = batch_udf(
            docs.sparkSession, lambda texts: model.value.encode(texts), "array<int>"
        )
        return docs.withColumn(ids_col, encode_udf(to_valid_utf8(text_col)))

    def decode(
        self, docs: DataFrame, ids_col: str = "ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text, which is the original text after model normalisation. Null stays null.

        Control ids are skipped, null or out-of-range ids are treated as unknown, and invalid UTF-8
        bytes become U+FFFD. The SentencePiece whitespace marker, U+2581, is decoded as a space.
        """
        model = self._model
        decode_udf = batch_udf(
            docs.sparkSession, lambda ids: model.value.decode(ids), "string"
        )
        return docs.withColumn(text_col, decode_udf(ids_col))


class _Model:
    """SentencePiece model whose lookup tables are built lazily on each worker."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalize = self._file.normalize
        split = self._word_pattern.findall
        word_lists = (
            split(normalize(text)) if text else [] for text in texts.to_pylist()
        )
        ids = self._memo.encode(
            pa.concat_arrays(
                [pa.array([words], pa.list_(pa.string())) for words in word_lists]
            )
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._file.unk_id(),
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )
        dummy_prefix = " " if self._file.normalize("a").startswith(_SPACE) else ""
        texts = [
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in text_bytes.fill_null(b"").to_pylist()
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return to_id_list_array(
            map(
                self._piece_ids,
                self._segmenter.segment_each(words.to_numpy(zero_copy_only=False)),
            )
        )

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        ids, vocab, follows_unknown = [], self._ids, False
        for piece in pieces:
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif not follows_unknown:
                ids.append(self._file.unk_id())
            follows_unknown = piece not in vocab
        return ids

    @cached_property
    def _file(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Mapping from piece to token id, excluding unknown, control, byte and unused pieces."""
        processor = self._file
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        return {processor.id_to_piece(token_id): token_id for token_id in normal_ids}

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._file.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._file.is_byte, ids)) else []

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface form of each token as bytes, indexed by token id."""
        surfaces = {
            token_id: piece.replace(_SPACE, " ").encode()
            for piece, token_id in self._ids.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        surfaces[self._file.unk_id()] = " ⁇ ".encode()
        return pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(self._file))],
            pa.binary(),
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {
            piece: self._file.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        has_merge_ranks = all(score.is_integer() for score in scores.values())
        return MergeSegmenter(scores) if has_merge_ranks else UnigramSegmenter(scores)

    @cached_property
    def _word_pattern(self) -> re.Pattern[str]:
        """Regex that matches each word, or the whole text if any piece spans a word boundary.

        Without such pieces, all Viterbi paths converge after every word, so results can be cached per word.
        """
        spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in self._ids)
        return re.compile(
            "(?s).+" if spans_words else f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+"
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)
