"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by permuting each letter
vector by its position and multiplying the results (binding). A text's profile is the sum of its
trigram vectors (bundling), and a language's prototype is the sum of its texts' profiles.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from stockalign.llm.columns import text_or_empty, expand_struct
from stockalign.llm.hashing import find_run_starts, mix64
from stockalign.llm.workers import prepare_workers, row_udf

UNDETERMINED = "und"

_CODE_BITS, _WORD_BITS = 21, 64
_TRIGRAMS_PER_MATMUL = 64


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, each with an L2-normalized prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the language with the nearest prototype and its cosine similarity, floored at 0."""
        trigrams = _extract_trigrams(text)
        if not len(trigrams) or not self.languages:
            return UNDETERMINED, 0.0
        vector = _sum_trigram_vectors(trigrams, self.prototypes.shape[1])
        similarities = (
            self.prototypes @ vector / max(np.linalg.norm(vector), 1.0)
        ).round(12)
        return self.languages[similarities.argmax()], max(
            float(similarities.max()), 0.0
        )


def fit_language_profiles(
    docs: DataFrame,
    dimensions: int = 2048,
    max_languages: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language by summing the profiles of its texts.

    Each task pre-aggregates its texts, so only one vector per task and language is shuffled. The
    sums are integers and independent of row order. Rows with a null language or no letters are
    ignored, and duplicate rows each contribute. The model is collected and broadcast, so
    ``max_languages`` caps its size; exceeding the cap raises ``ValueError``.
    """
    if dimensions < 3 * _WORD_BITS or dimensions % _WORD_BITS:
        raise ValueError(
            f"dimensions must be a multiple of {_WORD_BITS}, and {3 * _WORD_BITS} at least"
        )
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    partial_sums = labelled.mapInArrow(
        lambda batches: _sum_by_language(batches, dimensions),
        "lang string, dimension int, total long",
    )
    sums = partial_sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    vector_expr = sort_array(collect_list(struct("dimension", "total")))["total"]
    table = (
        sums.groupBy("lang")
        .agg(vector_expr.alias("vector"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(table) > max_languages:
        raise ValueError(f"column {lang_col} names more than {max_languages} languages")
    vectors = np.array(table["vector"].to_pylist(), np.float64).reshape(-1, dimensions)
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
    return LanguageProfiles(tuple(table["lang"].to_pylist()), vectors / norms)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], computed on the full text without a shuffle.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically, and duplicate rows get identical results.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    identify_udf = row_udf(
        docs.sparkSession,
        lambda text: profiles_bc.value.identify(text),
        "lang_pred string, score double",
    )
    return expand_struct(docs, identify_udf(text_or_empty(text_col)))


def _sum_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
    for batch in batches:
        trigrams_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if len(trigrams := _extract_trigrams(text)):
                trigrams_by_language[language].append(trigrams)
        for language, trigrams in trigrams_by_language.items():
            totals[language] += _sum_trigram_vectors(
                np.concatenate(trigrams), dimensions
            )
    for language, total in totals.items():
        indices = np.arange(dimensions, dtype=np.int32)
        yield pa.record_batch(
            {
                "lang": [language] * dimensions,
                "dimension": indices,
                "total": total.astype(np.int64),
            }
        )


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0 (a separator)."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters), np.int32
    )


def _extract_trigrams(text: str) -> np.ndarray:
    """Encode each character trigram as an integer, padding the text with separators and collapsing adjacent ones."""
    codes = _letter_codes().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
    )
    keep_mask = np.ones(len(codes), bool)
    np.logical_or(codes[1:], codes[:-1], out=keep_mask[1:])
    codes = codes[keep_mask].astype(np.int64)
    return codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's fixed random vector, bit-packed into 64-bit words where a set bit means -1."""
    num_words = dimensions // _WORD_BITS
    return mix64(codes[:, None] * num_words + np.arange(num_words))


def _sum_trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors. On bit-packed vectors, multiplication is XOR and permutation is rotation."""
    trigrams = np.sort(trigrams)
    run_starts = find_run_starts(trigrams)
    positions = np.arange(3)
    codes = (
        trigrams[run_starts] >> positions[:, None] * _CODE_BITS & (1 << _CODE_BITS) - 1
    )
    letters, inverse = np.unique(codes.ravel(), return_inverse=True)
    vectors = letter_vectors(letters, dimensions)
    trigram_vectors = np.zeros((len(run_starts), vectors.shape[1]), np.uint64)
    for position, letter_indices in zip(positions, inverse.reshape(3, -1)):
        trigram_vectors ^= np.roll(vectors, position, axis=1).take(
            letter_indices, axis=0
        )

    # float32 represents integers exactly up to 2 ** 24.
    dtype = np.float32 if len(trigrams) < 1 << 24 else np.float64
    counts = np.diff(run_starts, append=len(trigrams)).astype(dtype)
    negative_counts = np.zeros(dimensions, dtype)
    for start in range(0, len(run_starts), _TRIGRAMS_PER_MATMUL):
        chunk = slice(start, start + _TRIGRAMS_PER_MATMUL)
        negative_counts += counts[chunk] @ np.unpackbits(
            trigram_vectors[chunk].view(np.uint8), axis=1
        ).astype(dtype)
    return len(trigrams) - 2 * negative_counts.astype(np.float64)
