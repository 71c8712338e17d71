"""Line-level text cleaning: remove non-prose lines, then reject documents that lose too much content.

Implemented as a single per-row expression using built-in functions, so no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stockalign.llm.columns import let, text_or_empty, expand_struct
from stockalign.operators.relational import alias_columns

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NOISE_MARK = r"[#*$%&<>!?=~^{}]"
_SENTENCE_MARK = "[.!?…。！？؟।]"
_MENU_SEPARATOR = "[|>»›•·]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Punctuation: a line is noise if it has at least this many noise characters and they exceed this fraction of it.
    min_noise_marks: int = 4
    max_noise_share: float = 0.1
    # Navigation: a line is a menu if two or more separators split it into items of at most this average length.
    max_menu_item_chars: int = 25
    navigation_lines: tuple[str, ...] = (
        "back to top",
        "click here",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "skip to content",
    )
    # Boilerplate: a line up to this length is boilerplate if it contains one of the phrases.
    max_notice_chars: int = 160
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "our newsletter",
        "privacy policy",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    # Document-level thresholds.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Clean each document line by line and flag whether it passes the quality rules.

    Columns computed on the raw text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the
    number of non-blank lines that duplicate an earlier line; ``n_repeat_words``, the number of words
    covered by repeated trigrams; and ``base_failed``, true for too few words or too much repetition.

    Columns produced by cleaning: ``clean_text``; ``removed_lines``, each with its zero-based line
    number and first failed rule; and ``lost_share``, the fraction of line characters removed. A
    document is ``kept`` unless it fails the base rules or loses more than ``max_lost_share``.

    Null text is treated as empty and rejected with all metrics 0. Blank lines are preserved. A document
    exactly at a threshold passes. Duplicate rows get identical results. Cost is O(n log n) for n words.
    """
    text = text_or_empty(text_col)
    doc_stats = struct(
        alias_columns(
            words=let(regexp_extract_all(text, lit(_WORD), 0), _word_stats),
            lines=let(_evaluate_lines(text, rules), _line_stats),
            n_symbols=_count_matches(text, _SYMBOL).cast("long"),
        )
    )
    return expand_struct(
        docs, let(doc_stats, lambda stats: _build_verdict(stats, rules))
    )


def _build_verdict(stats: Column, rules: QualityRules) -> Column:
    words, lines = stats["words"], stats["lines"]
    too_repetitive = (
        100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
    )
    base_failed = (words["n_words"] < rules.min_words) | too_repetitive
    return struct(
        alias_columns(
            n_words=words["n_words"],
            word_chars=words["word_chars"],
            n_symbols=stats["n_symbols"],
            n_dup_lines=lines["n_dup_lines"],
            n_repeat_words=words["n_repeat_words"],
            base_failed=base_failed,
            kept=~base_failed & (lines["lost_share"] <= rules.max_lost_share),
            clean_text=lines["clean_text"],
            removed_lines=lines["removed_lines"],
            lost_share=lines["lost_share"],
        )
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, line_number: Column) -> Column:
        return struct(
            alias_columns(
                text=line, number=line_number, rule=_first_failed_rule(line, rules)
            )
        )

    return transform(split(text, "\n"), evaluate_line)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    length = F.length(line)
    is_menu = _count_matches(line, _MENU_SEPARATOR) >= greatest(
        lit(2), length / rules.max_menu_item_chars - 1
    )
    is_link = line.rlike(
        rf"(?iU)^\W*+{_build_alternation(rules.navigation_lines)}\W*+$"
    )
    is_boilerplate = (length <= rules.max_notice_chars) & line.rlike(
        rf"(?iU)\b{_build_alternation(rules.boilerplate_phrases)}\b"
    )
    is_noise = _count_matches(line, _NOISE_MARK) > greatest(
        lit(rules.min_noise_marks - 1), length * rules.max_noise_share
    )
    return (
        when(~line.rlike(_WORD), lit(None))
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noise | ~line.rlike(_SENTENCE_MARK), "punctuation")
    )


def _line_stats(lines: Column) -> Column:
    def count_chars(line_structs: Column) -> Column:
        return F.length(concat_ws("", line_structs["text"]))

    def count_duplicates(texts: Column) -> Column:
        return (size(texts) - size(array_distinct(texts))).cast("long")

    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    return struct(
        alias_columns(
            n_dup_lines=let(
                F.filter(lines["text"], lambda line: line.rlike(_WORD)),
                count_duplicates,
            ),
            clean_text=concat_ws("\n", passed_lines["text"]),
            removed_lines=transform(failed_lines, lambda line: line.dropFields("text")),
            lost_share=count_chars(failed_lines) / greatest(count_chars(lines), lit(1)),
        )
    )


def _word_stats(words: Column) -> Column:
    repeat_starts = let(_sorted_windows(words), _starts_of_repeats)
    return struct(
        alias_columns(
            n_words=size(words).cast("long"),
            word_chars=F.length(concat_ws("", words)).cast("long"),
            n_repeat_words=let(repeat_starts, _count_covered_words),
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each sliding word window with its start index, sorted so that duplicates are adjacent."""

    def build_window(_: Column, start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(alias_columns(phrase=phrase, start=start))

    first_words = F.slice(
        words, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    )
    return sort_array(transform(first_words, build_window))


def _starts_of_repeats(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_phrase, next_phrase = (
            get(windows, index + offset)["phrase"] for offset in (-1, 1)
        )
        return (window["phrase"] == prev_phrase) | (window["phrase"] == next_phrase)

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the next start to avoid double counting."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW)),
    )
    return aggregate(
        word_counts, lit(0).cast("long"), lambda total, words: total + words
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _build_alternation(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
