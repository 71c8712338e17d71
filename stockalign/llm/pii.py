"""Information-theoretic PII redaction (based on Sanchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking one is not enough if other terms,
such as a rare name, allow re-identification. Entity c has information content IC(c) = -log p(c), of
which a term t reveals the pointwise mutual information PMI(c; t) = log p(c, t) / (p(c) p(t)). The
ratio PMI / IC is the term's *disclosure*: 0 if it is independent of the entity, and 1 if it only
occurs with the entity. Probabilities are document frequencies relative to the whole corpus. A term
counts anywhere in a document outside an identifier, regardless of its distance from the entity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    log,
    sha2,
    size,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from stockalign.llm.columns import unique_column_name, text_or_empty, expand_struct
from stockalign.llm.identifiers import (
    Span,
    normalize_identifier,
    find_identifiers,
    may_contain_identifier,
)
from stockalign.llm.workers import row_udf
from stockalign.operators.bloom import build_exclusion_filter, keys_of, roughly_keys_of
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.scratch import materialize, materialize_with_metric

TERM_KIND = "term"

_TERM = re.compile(r"\w+")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for flagging a term as revealing an entity, and the scope of its redaction."""

    max_disclosure: float = 0.9
    # Minimum number of distinct texts with the co-occurrence, since duplicates add no evidence.
    min_texts: int = 3
    # If True, redact a revealing term in all texts; otherwise only in those that also mention its entity.
    everywhere: bool = True


def sanitize(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Redact each document's identifiers and any terms that exceed the disclosure limit.

    Adds ``spans`` with code point offsets, ordered by kind (email, ip, card, phone, term), then by
    start. Adds ``clean_text``, where identifiers become placeholders such as ``[EMAIL]``, revealing
    numbers and names become ``[NUMBER]`` and ``[NAME]``, and other revealing terms are removed. By
    default these terms are redacted in every document, even if it does not mention their entity.
    Overlapping spans get a single replacement, that of the earliest span (the longest on a tie).

    Texts with no spans, including null and empty ones, are unchanged. Duplicate rows get identical
    results, and other columns are preserved regardless of their names. Texts are scanned in linear
    time without truncation. A fixed-size Bloom filter lets nearly all texts with no revealing
    terms bypass the shuffle.
    """
    input_cols = [f"column_{i}" for i in range(len(docs.columns))]
    df = docs.select("*", col(text_col).cast("string")).toDF(*input_cols, "text")
    text = text_or_empty("text")
    df, terms_to_redact = df.withColumn("digest", _digest(text)), _find_terms_to_redact(
        df, limits
    )

    with_terms = join_on(
        df.transform(roughly_keys_of(terms_to_redact, ["digest"])),
        terms_to_redact,
        ["digest"],
        "left",
    )
    without_terms = df.transform(build_exclusion_filter(terms_to_redact, ["digest"]))
    sanitize_udf = row_udf(
        docs.sparkSession, _sanitize_text, f"spans {_SPANS_TYPE}, clean_text string"
    )
    candidates = union_all(
        [with_terms, without_terms.filter(may_contain_identifier(text))]
    )
    sanitized = union_all(
        [
            expand_struct(candidates, sanitize_udf(text, "terms")),
            without_terms.filter(~may_contain_identifier(text)),
        ]
    )

    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    clean_text = when(size(spans) > 0, col("clean_text")).otherwise(col("text"))
    result_col = unique_column_name(docs, "outcome")
    sanitized = sanitized.select(
        *input_cols, struct(alias_columns(spans=spans, clean_text=clean_text))
    )
    return expand_struct(
        sanitized.toDF(*docs.columns, result_col), col(result_col)
    ).drop(result_col)


def find_revealing_terms(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Return a materialized table of each ``term`` that reveals an ``entity``, per text ``digest``.

    Includes the ``disclosure`` score. Entities are hashed, so no scratch table lists them in plain text.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    mentions = _find_frequent_mentions(texts, limits.min_texts)
    disclosures = _compute_disclosures(texts, mentions, limits)
    doc_terms = (
        _explode_terms(_prefilter_by_mentions(texts, mentions))
        .transform(keys_of(disclosures, ["term"]))
        .distinct()
    )
    matches = join_on(
        join_on(doc_terms, mentions, ["digest"]), disclosures, ["cohort", "term"]
    )
    return materialize(matches.select("entity", "term", "digest", "disclosure"))


def _find_terms_to_redact(df: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Return a materialized table of the ``terms`` to redact per text ``digest``, omitting texts with none."""
    texts = df.select(text_or_empty("text").alias("text"))
    if limits.everywhere:
        disclosures = _compute_disclosures(
            texts, _find_frequent_mentions(texts, limits.min_texts), limits
        )
        texts_to_scan = texts.limit(0) if disclosures.isEmpty() else texts
        matches = _explode_terms(texts_to_scan).transform(
            keys_of(disclosures, ["term"])
        )
    else:
        matches = find_revealing_terms(texts, limits)
    return materialize(
        matches.groupBy("digest").agg(collect_set("term").alias("terms"))
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_frequent_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """Materialize one row per distinct text and ``entity``, for entities in at least ``min_texts`` distinct texts.

    Each row has the text's ``digest`` and ``copies``, and the entity's document frequency, ``with_entity``.
    Entities in exactly the same texts, such as those in one address list, form a ``cohort`` keyed by a hash of those texts.
    """
    entities_udf = row_udf(texts.sparkSession, _extract_entities, "array<string>")
    text = col("text")
    names = texts.filter(may_contain_identifier(text)).select(
        alias_columns(digest=_digest(text), name=explode(entities_udf(text)))
    )
    mentions = materialize(
        names.groupBy("digest", _digest(col("name")).alias("entity")).agg(
            count("*").alias("copies")
        )
    )
    cohort = array(*(bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)))
    entities = mentions.groupBy("entity").agg(
        *alias_columns(with_entity=F.sum("copies"), texts=count("*"), cohort=cohort)
    )
    return materialize(
        join_on(
            mentions,
            entities.filter(col("texts") >= min_texts).drop("texts"),
            ["entity"],
        )
    )


def _compute_disclosures(
    texts: DataFrame, mentions: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return a materialized table of the (``cohort``, ``term``) pairs whose ``disclosure`` exceeds the limit.

    A candidate pair is pruned if the term is so frequent that it would stay within the limit even
    if every document of the cohort contained it.
    """
    num_docs = texts.count()
    entity_count = col("with_entity")
    text = col("text")

    def compute_disclosure(joint_count: Column, entity_count: Column) -> Column:
        information_content = log(try_divide(lit(num_docs), entity_count))
        return try_divide(
            information_content + log(joint_count / col("with_term")),
            information_content,
        )

    def can_exceed_limit(entity_count: Column) -> Column:
        return compute_disclosure(entity_count, entity_count) > limits.max_disclosure

    # An entity mentioned in every document has zero information content, so there is nothing to disclose.
    cohorts = mentions.filter(entity_count < num_docs).drop("entity").distinct()
    cohorts, max_entity_count = materialize_with_metric(cohorts, F.max(entity_count))
    flagged = texts.select(text, may_contain_identifier(text).alias("is_suspect"))
    by_term = flagged.mapInArrow(_count_terms, "term string, with_term long").groupBy(
        "term"
    )
    terms = by_term.agg(F.sum("with_term").alias("with_term")).filter(
        col("with_term") >= limits.min_texts
    )
    rare_terms = materialize(terms.filter(can_exceed_limit(lit(max_entity_count))))

    doc_terms = (
        _explode_terms(_prefilter_by_mentions(texts, cohorts))
        .transform(roughly_keys_of(rare_terms, ["term"]))
        .distinct()
    )
    cooccurrences = join_on(
        join_on(doc_terms, rare_terms, ["term"]), cohorts, ["digest"]
    ).filter(can_exceed_limit(entity_count))
    count_exprs = alias_columns(with_both=F.sum("copies"), texts=count("*"))
    pairs = cooccurrences.groupBy("cohort", "with_entity", "term", "with_term").agg(
        *count_exprs
    )
    pairs = pairs.filter(col("texts") >= limits.min_texts)
    scored = pairs.select(
        "cohort",
        "term",
        compute_disclosure(col("with_both"), entity_count).alias("disclosure"),
    )
    return materialize(scored.filter(col("disclosure") > limits.max_disclosure))


def _prefilter_by_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Keep the texts referenced by ``mentions``, plus a few Bloom filter false positives, without a shuffle."""
    candidates = texts.filter(may_contain_identifier(col("text"))).withColumn(
        "digest", _digest(col("text"))
    )
    return candidates.transform(roughly_keys_of(mentions, ["digest"]))


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode each text into one (``digest``, ``term``) row per distinct term."""
    terms_udf = row_udf(texts.sparkSession, _extract_distinct_terms, "array<string>")
    text = col("text")
    term_arrays = texts.select(
        alias_columns(
            digest=_digest(text), terms=terms_udf(text, may_contain_identifier(text))
        )
    )
    # With a plain explode, the optimizer would infer a filter that evaluates the UDF a second time.
    return term_arrays.select("digest", explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )


def _find_non_identifier_terms(
    text: str, identifiers: list[Span]
) -> list[re.Match[str]]:
    """Return the term matches that do not overlap any identifier."""
    identifier_mask = bytearray(len(text))
    for _, start, end in identifiers:
        identifier_mask[start:end] = b"\x01" * (end - start)
    return [
        term
        for term in _TERM.finditer(text)
        if identifier_mask.find(1, *term.span()) < 0
    ]


def _extract_entities(text: str) -> list[str]:
    return list({normalize_identifier(text, span) for span in find_identifiers(text)})


def _extract_distinct_terms(text: str, is_suspect: bool) -> list[str]:
    """Return the distinct lowercased terms outside identifiers. Identifier detection only runs if ``is_suspect``."""
    identifiers = find_identifiers(text) if is_suspect else []
    terms = (
        (term[0] for term in _find_non_identifier_terms(text, identifiers))
        if identifiers
        else _TERM.findall(text)
    )
    return list(set(map(str.lower, terms)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term, per batch."""
    for batch in batches:
        doc_freqs: Counter[str] = Counter()
        for text, is_suspect in zip(
            batch["text"].to_pylist(), batch["is_suspect"].to_pylist()
        ):
            doc_freqs.update(_extract_distinct_terms(text, is_suspect))
        terms = pa.array(doc_freqs.keys(), pa.string())
        counts = pa.array(doc_freqs.values(), pa.int64())
        yield pa.record_batch({"term": terms, "with_term": counts})


def _sanitize_text(text: str, revealing: list[str] | None) -> tuple[list[Span], str]:
    spans = find_identifiers(text)
    if to_redact := set(revealing or ()):
        spans += [
            Span(TERM_KIND, *term.span())
            for term in _find_non_identifier_terms(text, spans)
            if term[0].lower() in to_redact
        ]
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                _get_replacement(span.kind, text[span.start : span.end]),
            ]
        cursor = max(cursor, span.end)
    return spans, "".join([*parts, text[cursor:]])


def _get_replacement(kind: str, span_text: str) -> str:
    if kind != TERM_KIND:
        return f"[{kind.upper()}]"
    if any(character.isdigit() for character in span_text):
        return "[NUMBER]"
    return "[NAME]" if span_text[0].isupper() else ""
