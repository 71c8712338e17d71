"""Tests for line-level cleaning and document filtering. Texts are synthetic, and many are deliberately low quality."""

from __future__ import annotations

from collections import Counter

from stockalign.llm.quality_rules import QualityRules, apply_quality_rules
from stockalign.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    read_column,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_metrics_match_reference_implementation(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c d b c d",
        *read_column(small_dir, "documents", "text"),
    ]
    rows = collect_sorted_by_id(apply_quality_rules(create_documents_df(spark, texts)))
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(counted_plainly, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert rows[0]["clean_text"] == ""


def test_removes_lines_by_matching_rule_and_keeps_prose(spark):
    rule_by_line = {
        "Home | News | Sport | Contact": "navigation",
        prose(1, 200): None,
        "  Read more...": "navigation",
        "": None,
        "This site uses cookies.": "boilerplate",
        "WIN!! NOW!! $$$": "punctuation",
        "Why?": None,
        "a heading without an end": "punctuation",
        prose(2, 200) + " Our privacy policy covers 5% of A > B cases": None,
    }
    (row,) = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, ["\n".join(rule_by_line)]))
    )
    assert row["removed_lines"] == [
        {"number": n, "rule": rule}
        for n, rule in enumerate(rule_by_line.values())
        if rule
    ]
    assert row["clean_text"] == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )
    assert row["kept"]


def test_keeps_document_exactly_at_max_lost_share(spark):
    clean_text = prose(3, 60)
    texts = [
        f"{clean_text}\n{'x' * (len(clean_text) + extra_chars)}"
        for extra_chars in (0, 1)
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts),
        QualityRules(max_lost_share=0.5, navigation_lines=()),
    )
    assert to_multiset(
        result_df.select("doc_id", "base_failed", "kept")
    ) == to_multiset([(0, False, True), (1, False, False)])


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, prose(4))] * 2),
        "KEPT",
        "n_words",
        "fields",
    )
    result_df = apply_quality_rules(docs_df).select(
        "doc_id", "kept", "n_words", "fields", "`a.b c`"
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, True, 80, "extra", "extra")] * 2
    )
    assert apply_quality_rules(create_documents_df(spark, [])).isEmpty()


def test_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    verdicts_df = quality_verdicts(spark, medium_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    labelled_df = verdicts_df.filter("n_words >= 50").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    assert set(to_multiset(labelled_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }
