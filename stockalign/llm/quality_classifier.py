"""A k-nearest-neighbour quality classifier based on latent semantic analysis (LSA).

Words, character shape trigrams and repetition counts are mapped to a fixed-size vector by feature
hashing and weighted by TF-IDF. A truncated singular value decomposition (SVD) of the labelled
examples defines the latent space (Deerwester et al., 1990).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from stockalign.llm.columns import text_or_empty, expand_struct
from stockalign.llm.hashing import hash_shingles, hash_words
from stockalign.llm.workers import batch_udf, row_udf
from stockalign.operators.relational import alias_columns

_WORD_SLOTS = 1021
_SHAPE_SLOTS = 509
_REPEAT_SLOTS = 2
_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS + _REPEAT_SLOTS

# Character shapes: A for uppercase, a for other letters, 9 for digits. Punctuation and whitespace are unchanged.
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 0x80),
)

_TEXTS_PER_BLOCK = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, with the L2-normalized embeddings and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(
        self, texts: list[bytes], neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return each text's weighted k-NN score, using exact cosine similarity to every example."""
        term_freqs = np.sqrt(
            np.array([_term_counts(text) for text in texts], np.float64)
        )
        has_words = term_freqs.any(axis=1)
        if not len(self.labels):
            return 0.5 * has_words
        similarities = _normalize_rows(term_freqs @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
        )
        weights = similarities[text_idx, example_idx] ** sharpness
        positive_votes, total_votes = (
            np.bincount(text_idx, w, len(texts))
            for w in (weights * self.labels[example_idx], weights)
        )
        return np.divide(
            positive_votes,
            total_votes,
            out=self.labels.mean() * has_words,
            where=total_votes > 0,
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on the documents that ``labels`` marks as good (1) or bad (0), joined by ID.

    The training set is a deterministic sample of at most ``max_examples`` distinct texts, which caps
    the data collected and broadcast. Duplicate texts are merged into one example with their mean
    label. Null IDs, other label values and texts with no words are ignored.
    """
    text = text_or_empty(text_col)
    texts = docs.select(alias_columns(id=col(id_col), digest=xxhash64(text), text=text))
    doc_labels = labels.select(
        alias_columns(id=col(id_col), label=col(label_col).cast("double"))
    ).filter("label IN (0, 1)")
    doc_labels = doc_labels.groupBy("id").agg(avg("label").alias("label"))
    # Sample on digests to avoid shuffling the full texts, then fetch the sampled texts in a second scan.
    candidates = (
        texts.filter(col("text").rlike(r"\S"))
        .drop("text")
        .distinct()
        .join(doc_labels, "id")
    )
    sample_keys = candidates.groupBy("digest").agg(
        *alias_columns(id=F.min("id"), label=avg("label"))
    )
    sample_keys = sample_keys.orderBy("digest").limit(max_examples)
    sample_texts = texts.join(broadcast(sample_keys), ["id", "digest"]).dropDuplicates(
        ["digest"]
    )

    count_terms_udf = row_udf(
        docs.sparkSession, lambda content: _term_counts(content).tobytes(), "binary"
    )
    sample = sample_texts.select(
        "digest", "label", count_terms_udf(col("text").cast("binary")).alias("counts")
    )
    sample = sample.toArrow().sort_by("digest")
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float32).reshape(
        -1, _SLOTS
    )

    term_freqs = np.sqrt(counts)
    idf = np.log((len(counts) + 2) / (np.count_nonzero(counts, axis=0) + 1)).astype(
        np.float32
    )
    projection = idf[:, None] * _randomized_svd(
        _normalize_rows(term_freqs * idf), dimensions
    )
    examples = _normalize_rows((term_freqs @ projection).astype(np.float64))
    return QualityModel(
        projection.astype(np.float64), examples, sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 9,
    sharpness: float = 4.0,
    min_score: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= min_score``, else 0.

    The score is the mean label of the nearest examples, weighted by cosine similarity raised to the
    power of ``sharpness``. Examples tied with the k-th neighbour are included. No shuffle is required.

    Null texts and texts with no words score 0. A text with no similar examples gets the mean training
    label, or 0.5 if the model has no examples. Duplicate rows get identical scores.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        blocks = (
            texts.slice(start, _TEXTS_PER_BLOCK).to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_BLOCK)
        )
        scores = np.concatenate(
            [model_bc.value.scores(block, neighbours, sharpness) for block in blocks]
        )
        return pa.StructArray.from_arrays(
            [scores, (scores >= min_score).astype(np.int32)], ["score", "predicted"]
        )

    score_udf = batch_udf(docs.sparkSession, score_batch, "score double, predicted int")
    return expand_struct(docs, score_udf(text_or_empty(text_col).cast("binary")))


def _term_counts(text: bytes) -> np.ndarray:
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return np.zeros(_SLOTS, np.float32)
    shapes = np.frombuffer(b" " + text.translate(_SHAPES) + b" ", np.uint8).astype(
        np.uint32
    )
    shape_trigrams = shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]
    adjacent_duplicates = np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
    duplicate_shingles = max(len(word_hashes) - 2, 1) - len(
        hash_shingles(word_hashes, 3)
    )
    features = (
        np.bincount(
            (word_hashes % np.uint64(_WORD_SLOTS)).view(np.int64), minlength=_WORD_SLOTS
        ),
        np.bincount(shape_trigrams % _SHAPE_SLOTS, minlength=_SHAPE_SLOTS),
        (adjacent_duplicates, duplicate_shingles),
    )
    return np.concatenate(features).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place and return the matrix. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized SVD (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), matrix.dtype
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )
