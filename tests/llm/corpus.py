"""Shared test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    seed: int, count: int, syllables: str = "ka lo mi ren tu sa vel or ni pa"
) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: int, count: int = 80) -> str:
    """Generate a single line of ``count`` synthetic words, grouped into ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "123 456 !?",
    "a\x00b \x1c c\x85d\u00a0e\u2028f\u3000g",
    "İSTANBUL ǅ ΣΟΦΟΣ \u212a e\u0301 \U0001f600\U0001f600 \U00010400 ﬁn 漢字かな。",
    "same line\r\nsame line\r\nsame line",
    "x" * 30_000,
    prose(99, 40_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b c")))


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries sorted by ID, nulls first."""
    return df.toArrow().sort_by(id_col, null_placement="at_start").to_pylist()


def read_column(data_dir: str, table: str, column: str) -> list:
    """Read one column of a Parquet test table as a list."""
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def reference_connected_components(
    count: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(count)`` with the smallest node ID in its connected component."""
    labels = list(range(count))
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
