"""Pipeline from raw documents to packed training sequences: clean, classify, deduplicate, sanitise and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, whatever their names, and modify only ``text``
and ``n_chars``. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from stockalign.llm.jaccard_join import drop_near_duplicates
from stockalign.llm.packing import assemble_sequences, pack_pieces
from stockalign.llm.pii import sanitize
from stockalign.llm.quality_classifier import score_quality
from stockalign.llm.quality_rules import apply_quality_rules
from stockalign.llm.queries import read_table, trained_quality_model
from stockalign.llm.tokens import tokenize_into_pieces
from stockalign.scratch import materialize
from stockalign.session import build_session


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _restore_with_clean_text(
        apply_quality_rules(_nest_document(docs)).filter("kept")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The model is trained on the original labelled documents in ``sf_dir``, since cleaning leaves few negative
    examples. The score threshold is inclusive. Duplicate rows are either all kept or all dropped.
    """
    scored_df = score_quality(
        _nest_document(docs), trained_quality_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact and near duplicates.

    Documents with a null id or no words never match another document and are kept.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII by generalising identifiers and the terms that reveal them. Preserves all rows and null texts."""
    return _restore_with_clean_text(sanitize(_nest_document(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    Use ``assemble_sequences`` to concatenate the chunks into sequences.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_copies),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run all stages, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


def _restore_with_clean_text(processed_df: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("clean_text"))
    document_schema = processed_df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        length = F.length("clean_text").cast(document_schema["n_chars"].dataType)
        is_unchanged = col("clean_text").eqNullSafe(col("text"))
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(length)
        )
    return processed_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
