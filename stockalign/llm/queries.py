"""Queries that run each corpus operator with production parameters, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from stockalign.llm.identifiers import IDENTIFIER_KINDS
from stockalign.llm.jaccard_join import link_documents
from stockalign.llm.language import identify_languages, fit_language_profiles
from stockalign.llm.license_templates import KEY_PHRASES
from stockalign.llm.licenses import scan_licenses
from stockalign.llm.packing import pack_pieces
from stockalign.llm.pii import sanitize
from stockalign.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from stockalign.llm.quality_rules import apply_quality_rules
from stockalign.llm.sentence_pieces import SentencePieceTokenizer
from stockalign.llm.tokens import tokenize_into_pieces
from stockalign.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    filter_urls,
    mine_url_rules,
    seed_labels,
)
from stockalign.llm.vector_dedup import link_vectors
from stockalign.operators.relational import alias_columns

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out() -> Column:
    """Flag the 20% of documents held out from training to evaluate model accuracy."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, line removal metrics, and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_count = size("removed_lines").cast("long").alias("n_removed_lines")
    evaluated_df = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", removed_count, "lost_share"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license key phrase positions and the labels of all matching templates."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    phrase_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin([phrase.name for phrase in KEY_PHRASES]),
    )
    summary_cols = alias_columns(
        n_base=size(phrase_matches).cast("long"),
        first_word=array_min(phrase_matches["first_word"]),
        last_word=array_max(phrase_matches["first_word"]),
        base_labels=format_labels(phrase_matches),
        labels=format_labels(col("licenses")),
    )
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", *summary_cols, "score"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its duplicate group, and whether deduplication keeps it."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching site rule or mined rule."""
    pages = read_table(spark, sf_dir, "pages")
    classified_df = filter_urls(
        pages, mine_url_rules(seed_labels(pages, SITE_RULES)), SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter(~_is_held_out()))
    )
    return predictions_df.select("doc_id", _is_held_out(), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group of exact and near duplicates."""
    return link_documents(read_table(spark, sf_dir, "documents"))


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    tokenizer = SentencePieceTokenizer(spark)
    decoded_df = tokenizer.decode(
        tokenizer.encode(read_table(spark, sf_dir, "documents"))
    )
    check_cols = alias_columns(
        n_tokens=array_size("ids").cast("long"),
        round_trip=col("decoded").eqNullSafe(col("text")),
    )
    return decoded_df.select("doc_id", "ids", *check_cols)


def trained_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents in the training split."""
    labels_df = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, sf_dir, "documents"), labels_df)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, using a vote of its nearest labelled neighbours."""
    scored_df = score_quality(
        read_table(spark, sf_dir, "documents"), trained_quality_model(spark, sf_dir)
    )
    return scored_df.select("doc_id", _is_held_out(), "score", "predicted")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all PII spans that ``sanitize`` would redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    count_cols = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    ]
    span_cols = alias_columns(
        base_sha256=sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256),
        spans=format_spans(col("spans")),
    )
    return sanitize(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *count_cols, *span_cols
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces_df = tokenize_into_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))
